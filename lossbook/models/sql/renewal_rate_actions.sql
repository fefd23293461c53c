-- uses: adjusted_family_years as group_years, credibility_loss_ratios
SELECT grpnum AS grpuid, * EXCLUDE (grpnum), blended_ratio / 0.75 - 1 AS rate_change FROM credibility_loss_ratios
