SELECT DISTINCT client_code AS client_id FROM mailing_list
