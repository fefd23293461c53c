-- uses: experience_by_family as figures
SELECT * EXCLUDE (loss_ratio),
       if(earnedprem < 0, '$-', '$') || format('{:,}', trunc(abs(earnedprem))::BIGINT)
           || right(earnedprem::VARCHAR, 3) AS earned_premium,
       if(incclaims < 0, '$-', '$') || format('{:,}', trunc(abs(incclaims))::BIGINT)
           || right(incclaims::VARCHAR, 3) AS incurred_claims,
       coalesce(format('{:,.2f}%', loss_ratio * 100), 'n/a') AS loss_ratio
FROM figures
