WITH deposited AS (
    SELECT *, (SELECT min(deposit_date) FROM deposits WHERE player_id = p.id AND deposit_date >= registration_date)
        AS deposit
    FROM players p
), played AS (
    SELECT *, (SELECT min(game_date) FROM game_transactions WHERE player_id = p.id AND game_date >= deposit) AS bet
    FROM deposited p
), paid AS (
    SELECT *, (SELECT min(withdrawal_date) FROM withdrawals WHERE player_id = p.id AND withdrawal_date >= bet) AS payout
    FROM played p
)
SELECT country, registration_type, count(*) AS registered, count(deposit) AS deposited, count(bet) AS placed_bet,
       count(payout) AS withdrew, avg(deposit - registration_date) AS mean_days_to_deposit
FROM paid
GROUP BY country, registration_type
