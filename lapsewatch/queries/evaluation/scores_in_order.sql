-- Each row of `scored` (grp, score, label), which the enclosing query defines, with the figures
-- that ranking metrics are means of.
SELECT *,
       avg(label) OVER (PARTITION BY grp ORDER BY score DESC) AS precision_here,
       (sum(1 - label) OVER (PARTITION BY grp ORDER BY score)
           - sum(1 - label) OVER (PARTITION BY grp, score) / 2)
           / nullif(sum(1 - label) OVER (PARTITION BY grp), 0) AS negatives_beaten
FROM scored
