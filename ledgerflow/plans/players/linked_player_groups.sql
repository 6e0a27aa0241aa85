WITH RECURSIVE links AS (
    SELECT DISTINCT a.player_id, b.player_id AS partner
    FROM withdrawals a
    JOIN withdrawals b USING (withdrawal_date, provider_id, currency, amount)
    WHERE a.player_id <> b.player_id AND amount <> floor(amount)
), reachable AS (
    SELECT player_id, partner FROM links
    UNION
    SELECT reachable.player_id, links.partner FROM reachable JOIN links ON links.player_id = reachable.partner
)
SELECT player_id, min(partner) AS group_id, count(*) AS group_players FROM reachable GROUP BY player_id
