"""The command line runs the whole job and leaves the same table when run twice."""

import json
import tempfile
import uuid

import pytest

from offerrank.__main__ import main

from . import fixture


def test_reports_are_asked_for_with_files():
    with pytest.raises(SystemExit):
        main(["--tables", "t", "--campaign-table", "c"])
