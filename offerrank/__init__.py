"""offerrank: personalised promotion lists from sales history, on Spark.

For each client of an audience, the library measures how often the client
bought each promoted item (direct affinity) and items of the same category
(category affinity), blends both into one score, keeps each client's best
``k`` items and publishes them as campaign rows, with reach and rank reports.
"""

from offerrank.plans.campaign import CampaignPlan
from offerrank.settings import DEFAULT_PARAMS, CampaignParams, build_session
from offerrank.sources.tables import SourceTables

__all__ = ["CampaignPlan", "CampaignParams", "DEFAULT_PARAMS", "SourceTables", "build_session"]
