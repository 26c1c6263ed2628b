-- The fact rows of holidays, once per dimension row with their id.
SELECT fact_days.* FROM fact_days JOIN dim_holiday USING (holiday_id) WHERE holiday_id != 0
