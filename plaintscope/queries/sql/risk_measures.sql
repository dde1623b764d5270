-- The measures of a relation named tallies: r recent, p prior and u recent untimely complaints,
-- and m, the greatest r. Each term of the score is put over the denominator m * base * r.
WITH terms AS (
    SELECT *, greatest(p, 10)::HUGEINT AS base, m * base * r AS whole,
        50 * r * base * r
            + 15 * least(greatest(r - p, 0), 2 * base) * m * r
            + 20 * least(20 * u, r) * m * base AS points
    FROM tallies
    WHERE r > 0
)
SELECT * EXCLUDE (r, p, u, m, base, whole, points), r AS recent_90d, p AS prior_90d,
    sign(r - p) * ((2000 * abs(r - p) + base) // (2 * base)) / 1e1 AS growth_pct,
    (20000 * u + r) // (2 * r) / 1e2 AS untimely_pct,
    CASE WHEN r >= 25 THEN (20 * points + whole) // (2 * whole) / 1e1 END AS risk_score
FROM terms
