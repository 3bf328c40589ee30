-- Charged conversations and amounts per country from the ledger's JSON details.
WITH t AS (
    SELECT DISTINCT transaction_id, details
    FROM wallet_transactions
    WHERE action IN ('DEDUCT', 'CHARGE') AND status = 'COMPLETED'
      AND details IS NOT NULL AND json_valid(details)
), c AS (
    SELECT transaction_id,
           json_transform(json_extract(details, '$.countryDistribution'),
                          '"MAP(VARCHAR, STRUCT(amount VARCHAR, quantity BIGINT))"') AS cd
    FROM t
    WHERE json_type(json_extract(details, '$.countryDistribution')) = 'OBJECT'
), e AS (
    SELECT transaction_id, unnest(map_entries(cd)) AS entry FROM c
)
SELECT entry.key AS country,
       count(*)::BIGINT AS transactions,
       coalesce(sum(entry.value.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(CAST(entry.value.amount AS DECIMAL(18, 4))), 0) AS amount
FROM e
GROUP BY entry.key
