SELECT feed_row, complaint_id, date_received, date_sent_to_company, product, company,
    complaint_id IS NOT NULL AND date_received IS NOT NULL
        AND product IS NOT NULL AND company IS NOT NULL AS complete
FROM {{parsed_feed}}
