-- Users per credit band.
WITH holders AS (SELECT DISTINCT prospective_user_id AS userid FROM onboarding WHERE user_saving_account_created_date IS NOT NULL),
r AS (SELECT c.*, TRY_CAST(c.report_order_date AS DATE) AS rd, TRY_CAST(nullif(c.bureau_score, '') AS INTEGER) AS sc
      FROM credit_reports c WHERE c.product = 'OWN' AND c.userid IN (SELECT userid FROM holders)),
first_report AS (
  SELECT userid, sc FROM (
    SELECT userid, sc, row_number() OVER (PARTITION BY userid ORDER BY rd ASC NULLS LAST, sc ASC NULLS LAST) AS rn
    FROM r) WHERE rn = 1
),
bands AS (
  SELECT userid,
         CASE WHEN sc IS NULL OR sc <= 0 THEN 'NTC' WHEN sc BETWEEN 1 AND 6 THEN 'ETB'
              WHEN sc BETWEEN 7 AND 9 THEN NULL WHEN sc BETWEEN 10 AND 600 THEN '10-600'
              WHEN sc BETWEEN 601 AND 680 THEN '601-680' WHEN sc BETWEEN 681 AND 720 THEN '681-720'
              ELSE '720+' END AS bureau_score_band
  FROM first_report
)
SELECT bureau_score_band, count(DISTINCT userid) AS user_count FROM bands GROUP BY 1
