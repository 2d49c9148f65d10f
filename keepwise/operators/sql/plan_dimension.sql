WITH {staged_subscribers},
tiers AS (
  SELECT DISTINCT
    CASE
      WHEN lower(contract) LIKE '%two year%' THEN 'enterprise'
      WHEN lower(contract) LIKE '%one year%' THEN 'pro'
      ELSE 'basic'
    END AS plan_tier
  FROM chosen
)
SELECT plan_tier,
  CAST(CASE plan_tier WHEN 'basic' THEN 1 WHEN 'pro' THEN 2 WHEN 'enterprise' THEN 3 ELSE 0 END AS BIGINT) AS plan_rank
FROM tiers
