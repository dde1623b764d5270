-- The SplitMix64 hash of every complaint_id in a relation named ids.
WITH bits AS (
    SELECT DISTINCT complaint_id, 1::UHUGEINT << 64 AS wrap,
        (complaint_id + (1::HUGEINT << 64))::UHUGEINT % wrap AS x
    FROM ids
), once AS (
    SELECT * REPLACE (xor(x, x >> 30) * '0xBF58476D1CE4E5B9'::UBIGINT::UHUGEINT % wrap AS x)
    FROM bits
), twice AS (
    SELECT * REPLACE (xor(x, x >> 27) * '0x94D049BB133111EB'::UBIGINT::UHUGEINT % wrap AS x)
    FROM once
)
SELECT complaint_id, xor(x, x >> 31)::DECIMAL(20, 0) AS sample_key FROM twice
