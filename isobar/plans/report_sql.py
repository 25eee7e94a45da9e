"""Reference SQL (DuckDB) for the reports over deduplicated station-days.

Each constant states a whole report over the views ``observations`` and
``locations``; tests compare the Spark jobs in :mod:`isobar.plans.reports`
with them.  ``DAYS`` is the shared prefix: strict date parsing, the
latest-arrival winner per station and day, the district lookup, and the
district days with calendar parts.
"""

DAYS = """
with dated as (
  select * replace (case when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                         then try_strptime(date, '%m/%d/%Y')::date end as date)
  from observations
), ranked as (
  select *, row_number() over (partition by location_id, date
                               order by received_at desc, source_file desc, line_no desc) as rn
  from dated where date is not null
), days as (
  select * exclude (rn),
         case when isnan(temperature_mean) then null else temperature_mean end as tm,
         case when isnan(temperature_max) then null else temperature_max end as tx,
         case when isnan(temperature_min) then null else temperature_min end as tn,
         case when isnan(precipitation_hours) then null else precipitation_hours end as ph,
         case when isnan(precipitation_sum) then null else precipitation_sum end as ps,
         year(date)::integer as year, month(date)::integer as month
  from ranked where rn = 1
), names as (
  select location_id, listed_at,
         regexp_replace(city_name, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as district
  from locations
), lookup as (
  select location_id, arg_max(district, listed_at) as district from names where district <> '' group by location_id
), ddays as (
  select d.*, l.district from days d join lookup l using (location_id)
), monthly as (
  select district, year, month, count(*) as readings, coalesce(sum(ph), 0)::double as total, avg(tm) as mean_temp
  from ddays group by all
)
"""

PEAK_MONTH_PER_DISTRICT_SQL = DAYS + """
select district, year, month, total as total_precipitation_hours from (
  select *, row_number() over (partition by district order by total desc, year, month) as r from monthly
) where r = 1
"""

TOP_WETTEST_DISTRICT_MONTHS_SQL = DAYS + """
select r::integer as rank, district, year, month, total as total_precipitation_hours from (
  select *, row_number() over (order by total desc, district, year, month) as r from monthly
) where r <= 10
"""

YEARLY_DISTRICT_SUMMARY_SQL = DAYS + """
select district, year, count(*) as readings, sum(ph)::double as total_precip_hours, sum(ps)::double as total_precip_mm,
       avg(tm) as mean_temp, max(tx) as max_temp, min(tn) as min_temp,
       count(*) filter (where ph > 0) as rainy_days
from ddays group by all
"""

DISTRICT_CLIMATE_ROLLUP_SQL = DAYS + """
select case grouping(district, year, month) when 0 then 'month' when 1 then 'year' when 3 then 'district' else 'all' end as level,
       district, year, month, count(*) as readings, sum(ph)::double as total_precip_hours, avg(tm) as mean_temp
from ddays group by rollup (district, year, month)
"""

MONTHLY_CLIMATOLOGY_SQL = DAYS + """
select district, month, count(*) as years, avg(total) as normal_hours, avg(mean_temp) as normal_temp
from monthly group by all
"""

TEMPERATURE_ANOMALY_BY_DISTRICT_MONTH_SQL = DAYS + """
select district, year, month, mean_temp, normal_temp, mean_temp - normal_temp as anomaly from (
  select *, avg(mean_temp) over (partition by district, month) as normal_temp from monthly
)
"""

RADIATION_SHARE_BY_DISTRICT_MONTH_SQL = DAYS + """
select district, month, count(*) as readings,
       (count(*) filter (where shortwave_radiation > 15 or isnan(shortwave_radiation)))::double
         / nullif(count(shortwave_radiation), 0) * 100 as percentage_above_15
from ddays group by all
"""

RADIATION_SHARE_BY_YEAR_MONTH_SQL = DAYS + """
select year, month, count(*) as readings,
       (count(*) filter (where shortwave_radiation > 15 or isnan(shortwave_radiation)))::double
         / nullif(count(shortwave_radiation), 0) * 100 as percentage_above_15
from days group by all
"""

WEEKLY_MAX_TEMPERATURE_BY_DISTRICT_SQL = DAYS + """
select district, year, month, weekofyear(date)::integer as week, max(tx) as weekly_max_temp
from ddays group by all
"""

MONTHLY_TEMPERATURE_EXTREMES_SQL = DAYS + """
, e as (select *, max(tx) over w as mx, min(tn) over w as mn from ddays window w as (partition by district, year, month))
select district, year, month, max(mx) as max_temp, min(date) filter (where tx = mx) as max_date,
       min(mn) as min_temp, min(date) filter (where tn = mn) as min_date
from e group by all
"""

ELEVATION_BAND_CLIMATE_SQL = DAYS + """
, elev as (select location_id, arg_max(elevation, listed_at) as elevation from locations group by location_id)
select case when elevation < 100 then 'low' when elevation < 500 then 'mid' when elevation < 1000 then 'high' else 'mountain' end as band,
       month, count(distinct location_id) as stations, count(*) as readings, avg(tm) as mean_temp, avg(ph) as mean_hours
from days join elev using (location_id) group by all
"""

DAILY_NETWORK_SUMMARY_SQL = DAYS + """
select date, count(distinct location_id) as stations, avg(tm) as mean_temp, max(tx) as max_temp, sum(ph)::double as total_hours
from days group by all
"""

WIND_ROSE_COUNTS_SQL = DAYS + """
select location_id,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][((floor((((wind_direction % 360) + 360) % 360 + 22.5) / 45))::integer % 8) + 1] as sector,
       case when wind_speed_max < 10 then '<10' when wind_speed_max < 20 then '10-20' when wind_speed_max < 40 then '20-40' else '>=40' end as speed_band,
       count(*) as days
from days where wind_direction is not null and wind_speed_max is not null and not isnan(wind_speed_max)
group by all
"""

MONTHLY_WETNESS_RANK_SQL = DAYS + """
select district, year, month, total as total_precipitation_hours,
       (rank() over (partition by district, month order by total desc))::integer as rank,
       (count(*) over (partition by district, month))::integer as years_compared
from monthly
"""

YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL = DAYS + """
select m.district, m.year, m.month, m.total, p.total as prev_total, m.total - p.total as change
from monthly m left join monthly p on p.district = m.district and p.month = m.month and p.year = m.year - 1
"""

PRECIPITATION_CONSISTENCY_CHECK_SQL = DAYS + """
select location_id, year, month, count(*) filter (where ph is not null and ps is not null) as judged,
       count(*) filter (where (ph = 0 and ps > 0) or (ph > 0 and ps = 0)) as contradictory,
       count(*) filter (where not isnan(rain_sum) and rain_sum > ps) as rain_below_sum
from days group by all having judged > 0
"""

HOTTEST_WEEK_PER_YEAR_SQL = """
with clean as (
  select case when regexp_matches(o.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              then try_strptime(o.date, '%m/%d/%Y') end as d, o.temperature_max
  from observations o left join locations l using (location_id)
), weekly as (
  select year(d)::integer as year, month(d)::integer as month, weekofyear(d)::integer as week, max(temperature_max) as t
  from clean group by all
)
select year, month, week, t as weekly_max_temp from (
  select *, row_number() over (partition by year order by t desc, month, week) as r
  from weekly where year is not null and t is not null and not isnan(t)
) where r = 1
"""

STRICT_DATE = "case when regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') then try_strptime({c}, '%m/%d/%Y')::date end"

LATE_ARRIVAL_REPORT_SQL = """
with o as (select received_at, """ + STRICT_DATE.format(c="date") + """ as d from observations)
select year(received_at)::integer as arrival_year, month(received_at)::integer as arrival_month,
       count(*) as rows, count(*) filter (where d is null) as undated,
       count(*) filter (where date_diff('day', d, received_at::date) > 7) as late,
       max(date_diff('day', d, received_at::date))::integer as max_lag_days,
       avg(date_diff('day', d, received_at::date)) as mean_lag_days
from o group by all
"""

STATION_COVERAGE_REPORT_SQL = """
with o as (select location_id, """ + STRICT_DATE.format(c="date") + """ as d from observations),
y as (select location_id, year(d)::integer as year, count(*) as rows, count(distinct d) as days_reported
      from o where d is not null group by all),
s as (select *, greatest(date_diff('day', greatest(make_date(year, 1, 1), date '2010-01-01'),
                                        least(make_date(year, 12, 31), date '2024-06-08')) + 1, 0)::integer as days_in_span from y)
select location_id, year, rows, days_reported, days_in_span,
       case when days_in_span > 0 then days_reported / days_in_span end as coverage, rows - days_reported as extra_rows
from s
"""

UNKNOWN_LOCATION_READINGS_SQL = """
with o as (select location_id, received_at, """ + STRICT_DATE.format(c="date") + """ as d from observations)
select location_id, count(*) as readings, min(received_at) as first_received_at, max(received_at) as last_received_at,
       min(d) as first_date, max(d) as last_date
from o where location_id not in (select location_id from locations) group by all
"""

LOCATION_REFERENCE_CHECK_SQL = """
with t as (
  select *, regexp_replace(city_name, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g') as name from locations
), listed as (
  select location_id, count(*) as listed_rows, count(distinct name) filter (where name <> '') as name_count
  from t group by all
), copies as (
  select location_id, max(n) > 1 as repeated from (
    select location_id, count(*) as n from locations
    group by location_id, latitude, longitude, elevation, utc_offset_seconds, timezone, timezone_abbreviation, city_name, listed_at
  ) group by location_id
), readings as (
  select location_id, count(*) as readings from observations group by all
), lookup as (
  select location_id, arg_max(name, listed_at) as current_name from t where name <> '' group by location_id
), ids as (select location_id from locations union select location_id from observations)
select i.location_id, coalesce(l.listed_rows, 0) as listed_rows, coalesce(r.readings, 0) as readings,
       coalesce(l.name_count, 0) as name_count, k.current_name, coalesce(l.listed_rows, 0) > 0 as listed,
       coalesce(c.repeated, false) as repeated_listing
from ids i left join listed l using (location_id) left join readings r using (location_id)
     left join lookup k using (location_id) left join copies c using (location_id)
"""

CLEAN_WEATHER_TABLE_SQL = """
with o as (select * exclude (source_file, line_no, received_at) replace (""" + STRICT_DATE.format(c="date") + """ as date) from observations)
select o.*, year(o.date)::integer as year, month(o.date)::integer as month, weekofyear(o.date)::integer as week,
       day(o.date)::integer as day, l.latitude, l.longitude, l.elevation, l.utc_offset_seconds, l.timezone,
       l.timezone_abbreviation, l.city_name
from o left join locations l using (location_id)
"""

WETTEST_WEEK_PER_DISTRICT_SQL = DAYS + """
, weekly as (
  select district, date_trunc('week', date)::date as week_start, coalesce(sum(ph), 0)::double as total, count(*) as readings
  from ddays group by all
)
select district, isoyear(week_start)::integer as iso_year, weekofyear(week_start)::integer as week, week_start,
       total as total_precipitation_hours, readings
from (select *, row_number() over (partition by district, isoyear(week_start) order by total desc, week_start) as r from weekly)
where r = 1
"""

STATION_FRESHNESS_SQL = """
with o as (select location_id, received_at, """ + STRICT_DATE.format(c="date") + """ as d from observations),
feed_end as (select max(received_at::date) as as_of from observations),
j as (select o.*, feed_end.as_of from o, feed_end)
select location_id, max(d) as last_date, max(received_at) as last_received_at,
       date_diff('day', max(d), max(as_of))::integer as days_since_report,
       count(*) filter (where received_at::date between as_of - 29 and as_of) as rows_last_30_days,
       coalesce(date_diff('day', max(d), max(as_of)) > 7, true) as silent
from j group by location_id
"""

REPORTING_GAPS_SQL = """
with o as (select distinct location_id, """ + STRICT_DATE.format(c="date") + """ as d from observations),
s as (select location_id, d, lag(d) over (partition by location_id order by d) as prev from o where d is not null)
select location_id, prev + 1 as gap_start, d - 1 as gap_end, (date_diff('day', prev, d) - 1)::integer as gap_days
from s where date_diff('day', prev, d) > 1
"""

ROLLING_7DAY_PRECIPITATION_SQL = DAYS + """
select location_id, date,
       coalesce(sum(ph) over w, 0)::double as precip_hours_7d, (count(ph) over w)::integer as days_with_value
from days
window w as (partition by location_id order by date range between interval 6 day preceding and current row)
"""

DRY_SPELL_RUNS_SQL = DAYS + """
, dry as (select location_id, date, date - (row_number() over (partition by location_id order by date))::integer as k
          from days where precipitation_hours = 0)
select location_id, min(date) as start_date, max(date) as end_date, count(*)::integer as days
from dry group by location_id, k having count(*) >= 7
"""

HEATWAVE_EVENTS_SQL = DAYS + """
, hot as (select location_id, date, temperature_max,
                 date - (row_number() over (partition by location_id order by date))::integer as k
          from days where temperature_max >= 34.0 and not isnan(temperature_max))
select location_id, min(date) as start_date, max(date) as end_date, count(*)::integer as days, max(temperature_max) as peak_temp
from hot group by location_id, k having count(*) >= 3
"""

DAY_OVER_DAY_TEMPERATURE_CHANGE_SQL = DAYS + """
, s as (select location_id, date, tm::double as t,
               lag(date) over w as pd, lag(tm::double) over w as prev_temp
        from days window w as (partition by location_id order by date))
select location_id, date, t as temperature_mean, prev_temp, t - prev_temp as change
from s where date_diff('day', pd, date) = 1
"""

CUMULATIVE_GROWING_DEGREE_DAYS_SQL = DAYS + """
, g as (select location_id, date, case when tm is null then 0.0 else greatest(0.0, tm::double - 10.0) end as gdd from days)
select location_id, date, gdd,
       sum(gdd) over (partition by location_id, year(date) order by date rows between unbounded preceding and current row) as gdd_ytd
from g
"""

LOCATION_NAME_HISTORY_SQL = """
with v as (select distinct on (location_id, listed_at) * from locations),
k as (select *, coalesce(regexp_replace(city_name, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g'), '') as name_key from v),
w as (select *, lead(listed_at) over s as nxt, lag(name_key) over s as prev_key
      from k window s as (partition by location_id order by listed_at))
select location_id, listed_at as valid_from, nxt as valid_to, nxt is null as is_current, city_name,
       case when prev_key is null then false else prev_key <> name_key end as name_changed,
       latitude, longitude, elevation
from w
"""

CONFLICTING_DAILY_READINGS_SQL = """
with o as (select * replace (""" + STRICT_DATE.format(c="date") + """ as date) from observations)
select location_id, date, count(*) as rows,
       count(distinct (weather_code, temperature_max, temperature_min, temperature_mean, apparent_temp_max,
                       apparent_temp_min, apparent_temp_mean, daylight_duration, sunshine_duration, precipitation_sum,
                       rain_sum, precipitation_hours, wind_speed_max, wind_gusts_max, wind_direction,
                       shortwave_radiation, evapotranspiration)) as distinct_readings,
       max(temperature_mean::double) filter (where not isnan(temperature_mean))
         - min(temperature_mean::double) filter (where not isnan(temperature_mean)) as temp_mean_spread,
       max(precipitation_hours::double) filter (where not isnan(precipitation_hours))
         - min(precipitation_hours::double) filter (where not isnan(precipitation_hours)) as hours_spread,
       max(received_at) as last_received_at
from o where date is not null group by location_id, date
having count(distinct (weather_code, temperature_max, temperature_min, temperature_mean, apparent_temp_max,
                       apparent_temp_min, apparent_temp_mean, daylight_duration, sunshine_duration, precipitation_sum,
                       rain_sum, precipitation_hours, wind_speed_max, wind_gusts_max, wind_direction,
                       shortwave_radiation, evapotranspiration)) >= 2
"""

CLEAN_WEATHER_BY_MONTH_PARTITIONS_SQL = "with clean as (" + CLEAN_WEATHER_TABLE_SQL + """)
select year, month, count(*) as rows from clean group by all
"""

GAP_FILLED_DAILY_SERIES_SQL = DAYS + """
, v as (select location_id, date, tm::double as v from days)
, span as (select location_id, min(date) as lo, max(date) as hi from v group by all)
, cal as (select location_id, unnest(generate_series(lo, hi, interval 1 day))::date as date from span)
, s as (select c.location_id, c.date, v.v from cal c left join v using (location_id, date))
, w as (
  select *,
         last_value(v ignore nulls) over (partition by location_id order by date rows between unbounded preceding and current row) as v0,
         last_value(case when v is not null then date end ignore nulls) over (partition by location_id order by date rows between unbounded preceding and current row) as d0,
         first_value(v ignore nulls) over (partition by location_id order by date rows between current row and unbounded following) as v1,
         first_value(case when v is not null then date end ignore nulls) over (partition by location_id order by date rows between current row and unbounded following) as d1
  from s
)
select location_id, date,
       case when v is not null then v
            when v0 is not null and v1 is not null then v0 + (v1 - v0) * date_diff('day', d0, date) / date_diff('day', d0, d1) end as temperature_mean,
       case when v is not null then false when v0 is not null and v1 is not null then true end as filled
from w
"""


def _profile_sql() -> str:
    from isobar.schemas import LANDING_FIELDS, WEATHER_FIELDS

    parts = []
    for name, kind in WEATHER_FIELDS + LANDING_FIELDS:
        value = f"case when isnan({name}) then null else {name} end" if kind == "float" else name
        if kind == "timestamp_ntz":
            lo, hi = (f"strftime({f}({value}), '%Y-%m-%d %H:%M:%S')" for f in ("min", "max"))
        else:
            lo, hi = (f"({f}({value}))::varchar" for f in ("min", "max"))
        nan = f"count(*) filter (where isnan({name}))" if kind == "float" else "0::bigint"
        parts.append(
            f"select '{name}' as column_name, count(*) as rows, count(*) filter (where {name} is null) as null_count, "
            f"{nan} as nan_count, count(distinct {value}) as distinct_count, {lo} as min_text, {hi} as max_text "
            "from observations"
        )
    return "\nunion all\n".join(parts)


OBSERVATION_QUALITY_PROFILE_SQL = _profile_sql()
