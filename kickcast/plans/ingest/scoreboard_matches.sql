-- uses: scoreboard_sections
WITH numbered AS (
    SELECT *, unnest(generate_series(1, (len(teams) + 1) // 2)) AS k
    FROM scoreboard_sections JOIN scoreboard_pages USING (page_id)
),
classified AS (
    SELECT *, CASE
        WHEN labels[k] IN ('FT', 'FT-Pens') THEN 'Full Time'
        WHEN lower(labels[k]) = 'postponed' THEN 'Postponed'
        WHEN lower(labels[k]) = 'canceled' THEN 'Canceled'
        WHEN page_date >= make_timestamp(epoch_us(fetched_at))::DATE THEN 'Upcoming'
        ELSE 'Other'
    END AS match_status
    FROM numbered
)
SELECT
    page_id, section_no, k::INT AS match_no, league,
    CASE
        WHEN match_status = 'Upcoming'
            AND upper(labels[k]) SIMILAR TO '(0?[1-9]|1[0-2]):[0-5]?[0-9] [AP]M'
            THEN page_date + strptime(upper(labels[k]), '%I:%M %p')::TIME
        ELSE page_date::TIMESTAMP
    END AS date_time,
    strftime(page_date, '%Y%m%d')::BIGINT AS date_key,
    teams[2 * k - 1] AS home,
    teams[2 * k] AS away,
    CASE WHEN scores[2 * k - 1] SIMILAR TO '[0-9]{1,9}' THEN scores[2 * k - 1]::INT END
        AS goals_home,
    CASE WHEN scores[2 * k] SIMILAR TO '[0-9]{1,9}' THEN scores[2 * k]::INT END
        AS goals_away,
    match_status
FROM classified
