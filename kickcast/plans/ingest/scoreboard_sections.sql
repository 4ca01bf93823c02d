-- The league cards of each page, for the site's own markup, in which no cell holds another.
WITH cards AS (
    SELECT page_id, generate_subscripts(found, 1)::INT AS section_no, unnest(found) AS card
    FROM (
        SELECT page_id, [
            section FOR section IN regexp_extract_all(html, '(?s)<section\b.*?</section>')
            IF list_has_all(
                string_split(regexp_extract(section, '^[^>]* class="([^"]*)"', 1), ' '),
                ['Card', 'gameModules']
            )
        ] AS found
        FROM scoreboard_pages
    )
),
cells AS (
    SELECT page_id, section_no, [
        regexp_extract_all(
            card,
            '(?s)<(?:div|h3) [^>]*class="(?:[^"]* )?' || marker || '[ "][^>]*>'
                || '(.*?)</(?:div|h3)>',
            1
        )
        FOR marker IN
            ['Card__Header__Title', 'ScoreCell__TeamName', 'ScoreCell__Score', 'ScoreCell__Time']
    ] AS lists
    FROM cards
),
texts AS (
    SELECT page_id, section_no, [[
        trim(regexp_replace(coalesce(array_to_string([
            CASE
                WHEN token LIKE '&#x%;' THEN chr(('0' || token[3:-2])::INT)
                WHEN token LIKE '&#%;' THEN chr(token[3:-2]::INT)
                ELSE coalesce(
                    MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"'}[token], token
                )
            END
            FOR token IN regexp_extract_all(
                regexp_replace(cell, '<[^>]*>', '', 'g'), '&#?\w+;|&|[^&]+'
            )
        ], ''), ''), '\s+', ' ', 'g'), ' ')
        FOR cell IN one_list
    ] FOR one_list IN lists] AS lists
    FROM cells
)
SELECT
    page_id, section_no, lists[1][1] AS league,
    lists[2] AS teams, lists[3] AS scores, lists[4] AS labels
FROM texts
