WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, printed_card_number AS card
    FROM accepted_lines
    WHERE user_id IS NOT NULL
), reached AS (
    SELECT DISTINCT user_id, user_id AS origin FROM links
    UNION
    SELECT partner.user_id, origin
    FROM reached
    JOIN links AS own USING (user_id)
    JOIN links AS partner ON partner.card = own.card AND partner.user_id > origin
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
), sizes AS (
    SELECT
        group_id,
        count(DISTINCT user_id) AS group_customer_count,
        count(DISTINCT card) AS group_card_count
    FROM members
    JOIN links USING (user_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
