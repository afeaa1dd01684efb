"""The one model with a closed form, in DuckDB SQL over the inputs. The tests compare the two."""

from adlogs.operators.sql import CLEANED_LOGS

SPEND_RESPONSE_CURVES = f"""
SELECT xyz_campaign_id AS campaign_id, count(*) AS row_count,
       if(count(DISTINCT y) = 1, 0, regr_slope(y, x)) AS slope,
       if(count(DISTINCT y) = 1, min(y), regr_intercept(y, x)) AS intercept,
       if(count(DISTINCT y) = 1, NULL, regr_r2(y, x)) AS r_squared
FROM (SELECT *, ln(spent) AS x, ln(1 + total_conversion) AS y
      FROM {CLEANED_LOGS} WHERE spent > 0 AND xyz_campaign_id IS NOT NULL)
GROUP BY campaign_id HAVING count(*) >= 10 AND count(DISTINCT spent) > 1
"""
