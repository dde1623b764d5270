-- The stored complaints and their derived columns, with empty text and markers as null.
SELECT complaint_id, date_received, date_sent_to_company, year_month, response_days, is_timely,
    has_narrative, narrative_word_count,
    CASE WHEN COLUMNS('^(sub|company|consumer|product|issue|narrative$|state|zip|tags|timely)')
            NOT IN {{missing_markers}}
        THEN COLUMNS('^(sub|company|consumer|product|issue|narrative$|state|zip|tags|timely)')
    END
FROM {{derived_complaints}}
