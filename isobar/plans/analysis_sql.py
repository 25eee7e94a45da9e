"""DuckDB SQL that states what the jobs of :mod:`isobar.plans.analysis` return, over ``observations`` and ``locations``."""

from isobar.plans.reports import DISTRICT_LOOKUP_SQL, OBSERVATION_DEDUP_SQL

DAYS_CTES = f"""
with days as ({OBSERVATION_DEDUP_SQL}),
lookup as ({DISTRICT_LOOKUP_SQL}),
readings as (select d.*, l.district, year(date)::integer as year, month(date)::integer as month from days d join lookup l using (location_id)),
places as (select distinct on (location_id) * from locations order by location_id, listed_at desc)
"""

_DISTANCE = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

NEIGHBOUR_DIFFERENCES_CTES = DAYS_CTES + f"""
, own as (
  select location_id, date, temperature_max::double as temperature_max,
         temperature_max::double - avg(temperature_max::double) over (partition by location_id, month(date)) as departure
  from days where temperature_max is not null and not isnan(temperature_max) and location_id in (select location_id from places)
), near as (
  select a.location_id, b.location_id as neighbour_id from places a join places b on a.location_id <> b.location_id
  qualify row_number() over (partition by a.location_id order by {_DISTANCE}, b.location_id) <= 5
), around as (
  select n.location_id, o.date, count(*)::integer as neighbours, median(o.departure) as neighbour_departure
  from near n join own o on o.location_id = n.neighbour_id group by all
), differences as (
  select location_id, date, temperature_max, neighbours, departure, neighbour_departure, departure - neighbour_departure as difference
  from own join around using (location_id, date)
)
"""

STATION_NEIGHBOUR_CHECK_SQL = NEIGHBOUR_DIFFERENCES_CTES + """
select * from differences qualify abs(difference) > 3 * sqrt(avg(difference * difference) over (partition by location_id))
"""

MONTHLY_CLIMATE_GRID_SQL = DAYS_CTES + f"""
, monthly as (
  select location_id, year(date)::integer as year, month(date)::integer as month,
         avg(temperature_mean::double) filter (where not isnan(temperature_mean)) + 0.0065 * any_value(elevation) as t,
         avg(precipitation_sum::double) filter (where not isnan(precipitation_sum)) as p
  from days join places using (location_id) group by all
), points as (
  select a.location_id, b.latitude, b.longitude, 1 / (1 + pow({_DISTANCE}, 2)) as w
  from places a,
       (select lat.i / 10.0 as latitude, lon.i / 10.0 as longitude
        from range((select floor(min(latitude) * 10)::bigint - 10 from places), (select ceil(max(latitude) * 10)::bigint + 10 from places)) lat(i),
             range((select floor(min(longitude) * 10)::bigint - 10 from places), (select ceil(max(longitude) * 10)::bigint + 10 from places)) lon(i)) b
  where {_DISTANCE} <= 50
)
select latitude::decimal(3,1) as latitude, longitude::decimal(4,1) as longitude, year, month, count(*) as stations,
       sum(t * w) / sum(w) filter (where t is not null) as sea_level_temperature,
       sum(p * w) / sum(w) filter (where p is not null) as daily_precipitation_mm
from monthly join points using (location_id) where t is not null or p is not null group by all
"""

MONTHLY_RESTATEMENT_REPORT_SQL = DAYS_CTES + f"""
, early as ({OBSERVATION_DEDUP_SQL.replace("where date is not null", "where date is not null and received_at < date_trunc('month', date) + interval 1 month + interval 7 day")}),
both_states as (
  select r.district, r.year, r.month, e.location_id is not null as known,
         e.location_id is not null and (e.source_file <> r.source_file or e.line_no <> r.line_no) as changed,
         r.precipitation_hours::double as h, r.temperature_mean::double as t, e.precipitation_hours::double as eh, e.temperature_mean::double as et
  from readings r left join early e using (location_id, date)
), months as (
  select district, year, month, count(*) filter (where known) as first_readings, count(*) as current_readings,
         count(*) filter (where not known) as added, count(*) filter (where changed) as corrected,
         sum(eh) filter (where not isnan(eh)) as first_hours, sum(h) filter (where not isnan(h)) as current_hours,
         avg(et) filter (where not isnan(et)) as first_mean_temp, avg(t) filter (where not isnan(t)) as current_mean_temp
  from both_states group by all
)
select district, year, month, first_readings, current_readings, added, corrected, first_hours, current_hours,
       current_hours - first_hours as hours_change, first_mean_temp, current_mean_temp from months
"""

DISTRICT_DROUGHT_INDEX_SQL = DAYS_CTES + """
, monthly as (
  select district, year, month, max(day(last_day(date)))
           * (avg(precipitation_sum::double) filter (where not isnan(precipitation_sum)) - avg(evapotranspiration::double) filter (where not isnan(evapotranspiration))) as b
  from readings group by all
), three as (
  select a.district, a.year, a.month, a.b as balance_mm, a.b + p.b + q.b as b3
  from monthly a
  left join monthly p on p.district = a.district and p.year * 12 + p.month = a.year * 12 + a.month - 1
  left join monthly q on q.district = a.district and q.year * 12 + q.month = a.year * 12 + a.month - 2
), indexed as (
  select *, case when max(b3) over same > min(b3) over same then (b3 - avg(b3) over same) / stddev_samp(b3) over same end as i
  from three window same as (partition by district, month)
)
select district, year, month, balance_mm, b3 as balance_3m_mm, i as drought_index, i <= -1 as drought from indexed
"""

DISTRICT_TEMPERATURE_TREND_SQL = DAYS_CTES + """
, monthly as (
  select district, year, month, avg(temperature_mean::double) as t from readings where temperature_mean is not null and not isnan(temperature_mean) group by all
), pairs as (
  select a.district, b.t - a.t as change, (b.t - a.t) / (b.year - a.year) as slope
  from monthly a join monthly b on a.district = b.district and a.month = b.month and a.year < b.year
)
select district, any_value(months) as months, count(*) as pairs, 10 * median(slope) as trend_per_decade,
       count(*) filter (where change > 0.0001) as rising, count(*) filter (where change < -0.0001) as falling
from pairs join (select district, count(*) as months from monthly group by all) using (district) group by district
"""

CLEAN_WEATHER_TABLE_AS_LISTED_SQL = """
with dated as (
  select * replace (case when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') then try_strptime(date, '%m/%d/%Y')::date end as date), row_number() over () as n
  from observations
), listed as (
  select d.n, l.* exclude (location_id), row_number() over (partition by d.n order by l.listed_at desc) as k
  from dated d join (select distinct * from locations) l on l.location_id = d.location_id and l.listed_at::date <= d.date
)
select d.* exclude (n, source_file, line_no, received_at), year(date)::integer, month(date)::integer, weekofyear(date)::integer, day(date)::integer,
       latitude, longitude, elevation, utc_offset_seconds, timezone, timezone_abbreviation, city_name, listed_at
from dated d left join (select * from listed where k = 1) l using (n)
"""

REGIONAL_STORM_EVENTS_SQL = DAYS_CTES.replace("with days", "with recursive days", 1) + f"""
, wet as (
  select date, location_id, precipitation_sum::double as mm, latitude, longitude
  from days join places using (location_id) where precipitation_sum >= 100 and not isnan(precipitation_sum)
), links as (
  select a.date as a_date, a.location_id as a_id, b.date as b_date, b.location_id as b_id
  from wet a join wet b on abs(a.date - b.date) <= 1 and (a.location_id = b.location_id or {_DISTANCE} <= 50)
), reached as (
  select a_date as date, a_id as location_id, a_date as r_date, a_id as r_id from links
  union
  select r.date, r.location_id, l.b_date, l.b_id from reached r join links l on l.a_date = r.r_date and l.a_id = r.r_id
), storms as (
  select date, location_id, min((r_date, r_id)) as storm from reached group by all
)
select min(date) as start_date, arg_min(location_id, (date, location_id)) as first_location_id, max(date) as end_date, count(distinct location_id) as stations,
       count(*) as station_days, max(mm) as peak_mm, arg_max(location_id, (mm, -location_id)) as peak_location_id
from storms join wet using (date, location_id) group by storm
"""

SIMILAR_WEATHER_DAYS_SQL = DAYS_CTES + """
, measured as (
  select location_id, date, case when not isnan(temperature_mean) then temperature_mean::double end as t,
         case when not isnan(precipitation_hours) then precipitation_hours::double end as p
  from days where location_id in (select location_id from places)
), apart as (
  select location_id, date, t - avg(t) over usual as t, p - avg(p) over usual as p
  from measured window usual as (partition by location_id, month(date))
), scaled as (
  select location_id, date, coalesce(t / (select sqrt(avg(t * t)) from apart), 0) as t, coalesce(p / (select sqrt(avg(p * p)) from apart), 0) as p from apart
), patterns as (
  select date, list(coalesce(t, 0) order by location_id) || list(coalesce(p, 0) order by location_id) as pattern, sqrt(sum(t * t + p * p)) as length
  from (select distinct date from scaled) cross join (select distinct location_id from scaled) left join scaled using (location_id, date)
  group by date having length > 0
), pairs as (
  select a.date, b.date as similar_date, round(list_dot_product(a.pattern, b.pattern) / (a.length * b.length), 12) as similarity
  from patterns a join patterns b on year(a.date) <> year(b.date)
)
select date, (row_number() over best)::integer as rank, similar_date, similarity from pairs
window best as (partition by date order by similarity desc, similar_date) qualify rank <= 5
"""

# What was known at the start of each day of the latest year, from all rows that had arrived by then.
LATEST_KNOWN_TEMPERATURE_SQL = DAYS_CTES + """
, valid as (
  select location_id, date, temperature_max::double as observed from days
  where temperature_max is not null and not isnan(temperature_max) and location_id in (select location_id from places)
), wanted as (
  select * from valid where year(date) = (select max(year(date)) from valid)
), landed as (
  select * replace (case when regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') then try_strptime(date, '%m/%d/%Y')::date end as date) from observations
), before as (
  select w.location_id, w.date, l.date as earlier, arg_max({'value': l.temperature_max::double}, (l.received_at, l.source_file, l.line_no)).value as value
  from wanted w join landed l on l.location_id = w.location_id and l.date < w.date and l.received_at < w.date
  group by all
), known as (
  select location_id, date, arg_max(value, earlier) as latest_known from before where value is not null and not isnan(value) group by all
)
select location_id, date, observed, latest_known from wanted left join known using (location_id, date)
"""
