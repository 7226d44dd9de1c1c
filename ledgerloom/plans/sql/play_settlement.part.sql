@@current_plays@@,
fee_lists AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(entry_fee) THEN try(from_json(entry_fee, '[{"currency":"VARCHAR","amount":"DOUBLE"}]')) END, []) AS fee_list,
        CASE WHEN json_valid(original_entry_fee) THEN try(from_json(original_entry_fee, '{"currency":"VARCHAR","amount":"DOUBLE"}')) END AS original_fee_obj,
        CASE WHEN json_valid(prize_pool) THEN try(from_json(prize_pool, '{"currency":"VARCHAR","rewards":["DOUBLE"]}')) END AS pool
    FROM current_plays
),
fees AS (
    SELECT *,
        list_filter(fee_list, lambda x: x.currency = 'soft')[1] AS soft_e,
        list_filter(fee_list, lambda x: x.currency LIKE 'B%' AND substr(x.currency, 2) IN ('USD', 'ETH', 'XTZ', 'BOLT'))[1] AS bonus_e,
        list_filter(fee_list, lambda x: x.currency IN ('USD', 'ETH', 'XTZ', 'BOLT'))[1] AS hard_e
    FROM fee_lists
),
typed_plays AS (
    SELECT *,
        soft_e.currency AS soft_currency, soft_e.amount AS soft_fee,
        bonus_e.currency AS bonus_currency, bonus_e.amount AS bonus_fee,
        hard_e.currency AS hard_currency, hard_e.amount AS hard_fee,
        original_fee_obj.currency AS original_currency, original_fee_obj.amount AS original_fee,
        CASE WHEN soft_e IS NOT NULL THEN 'soft' WHEN hard_e IS NOT NULL OR bonus_e IS NOT NULL THEN 'hard' ELSE 'unknown' END AS game_type,
        CASE WHEN flags & 1 <> 0 THEN '01. started' WHEN flags & 2 <> 0 THEN '02. cancelled' WHEN flags & 4 <> 0 THEN '03. pending'
             WHEN flags & 8 <> 0 THEN '04. finished' WHEN flags & 16 <> 0 THEN '05. expired' ELSE '99. unknown' END AS game_status,
        CASE WHEN flags & 32 <> 0 THEN 'fake' ELSE 'normal' END AS fake_flag
    FROM fees
),
payouts AS (
    SELECT *,
        CASE WHEN n_status > 1 THEN 'multiple_game_status_in_progress'
             WHEN game_status = '01. started' THEN 'game_in_progress'
             WHEN game_status IN ('02. cancelled', '05. expired') THEN 'refund'
             WHEN game_status = '03. pending' THEN 'match_in_progress'
             WHEN game_status = '04. finished' THEN 'win'
             ELSE 'unknown' END AS provisional,
        CASE WHEN n_status = 1 AND game_status IN ('03. pending', '04. finished', '05. expired')
             THEN CAST(date_diff('second', created_at, ended_at) AS BIGINT) END AS playtime_seconds,
        CASE WHEN n_status = 1 AND game_status = '04. finished' THEN position END AS settled_position
    FROM (SELECT *, count(DISTINCT game_status) OVER (PARTITION BY match_id, fake_flag) AS n_status FROM typed_plays)
),
settled AS (
    SELECT *,
        CASE WHEN provisional <> 'win' THEN provisional
             WHEN settled_position IS NOT NULL AND settled_position >= 0 AND settled_position < len(coalesce(pool.rewards, [])) THEN 'win'
             ELSE 'no_win' END AS payout_status,
        CASE WHEN provisional <> 'win' THEN NULL
             WHEN settled_position IS NOT NULL AND settled_position >= 0 AND settled_position < len(coalesce(pool.rewards, [])) THEN pool.rewards[settled_position + 1]
             ELSE 0.0 END AS prize,
        CASE WHEN provisional = 'win' AND settled_position IS NOT NULL AND settled_position >= 0 AND settled_position < len(coalesce(pool.rewards, []))
             THEN pool.currency END AS prize_currency
    FROM payouts
)
