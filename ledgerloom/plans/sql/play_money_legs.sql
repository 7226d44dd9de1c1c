WITH @@play_settlement@@,
fee_leg AS (
    SELECT id, coalesce(CASE WHEN soft_fee IS NOT NULL THEN soft_currency END,
                        CASE WHEN hard_fee IS NOT NULL THEN hard_currency END,
                        CASE WHEN bonus_fee IS NOT NULL THEN bonus_currency END) AS currency,
           coalesce(soft_fee, hard_fee, bonus_fee) AS amount, created_at, updated_at, payout_status, prize, prize_currency
    FROM settled
)
SELECT id, 'entry_fee' AS leg, currency, abs(amount) AS amount, created_at AS leg_at FROM fee_leg WHERE amount IS NOT NULL
UNION ALL
SELECT id, 'refund', currency, abs(amount), updated_at FROM fee_leg WHERE amount IS NOT NULL AND payout_status = 'refund'
UNION ALL
SELECT id, 'win', prize_currency, abs(prize), updated_at FROM fee_leg WHERE payout_status = 'win'
