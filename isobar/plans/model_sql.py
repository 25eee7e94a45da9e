"""Reference SQL (DuckDB) for the least-squares model queries.

The fit is the closed form: means and population covariances of the three
features and the label, and the normal system solved by Cramer's rule.  The
determinant expressions are generated once, at import, from the covariance
names; each constant is then a complete query over ``observations`` and
``locations``.
"""

FEATURES = ["precipitation_hours", "sunshine_duration", "wind_speed_max"]
LABEL = "evapotranspiration"
_SHORT = {"precipitation_hours": "p", "sunshine_duration": "s", "wind_speed_max": "w", "evapotranspiration": "y"}


def _cov(a, b):
    x, y = sorted((_SHORT[a], _SHORT[b]), key="psw y".index)
    return f"c_{x}{y}"


def _det3(m):
    return (
        f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]}))"
        f" - ({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][0]}))"
        f" + ({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))"
    )


_A = [[_cov(a, b) for b in FEATURES] for a in FEATURES]
_B = [_cov(f, LABEL) for f in FEATURES]
_DET = _det3(_A)
_COEFS = [
    f"{_det3([[_B[i] if j == k else _A[i][j] for j in range(3)] for i in range(3)])} / {_DET}" for k in range(3)
]

_MOMENTS = ",\n       ".join(
    ["count(*) as n"]
    + [f"avg({c}::double) as m_{_SHORT[c]}" for c in FEATURES + [LABEL]]
    + [
        f"covar_pop({a}::double, {b}::double) as {_cov(a, b)}"
        for i, a in enumerate(FEATURES + [LABEL])
        for b in (FEATURES + [LABEL])[i:]
    ]
)

_SOLVED = f"""
  select *, {_COEFS[0]} as b_p, {_COEFS[1]} as b_s, {_COEFS[2]} as b_w
  from moments
"""

CLEAN_MAY_ROWS = """
with clean as (
  select o.*, case when regexp_matches(o.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                   then try_strptime(o.date, '%m/%d/%Y')::date end as d, l.city_name
  from observations o left join locations l using (location_id)
), may as (
  select *, ((location_id * 7 + year(d) * 3 + day(d) + 42) % 5 + 5) % 5 = 0 as held_out
  from clean
  where month(d) = 5
    and precipitation_hours is not null and not isnan(precipitation_hours)
    and sunshine_duration is not null and not isnan(sunshine_duration)
    and wind_speed_max is not null and not isnan(wind_speed_max)
    and evapotranspiration is not null and not isnan(evapotranspiration)
)
"""

KEY_SPLIT_MAY_MODEL_SQL = CLEAN_MAY_ROWS + f"""
, moments as (select {_MOMENTS} from may where not held_out)
, fit as (select *, m_y - b_p * m_p - b_s * m_s - b_w * m_w as b0 from ({_SOLVED}))
, test as (
  select count(*) as n_test,
         avg(power(evapotranspiration::double - (b0 + b_p * precipitation_hours + b_s * sunshine_duration + b_w * wind_speed_max), 2)) as mse,
         var_pop(evapotranspiration::double) as var_y
  from may, fit where held_out
)
select fit.n as train, test.n_test as test, b0 as intercept, b_p as coef_precipitation_hours,
       b_s as coef_sunshine_duration, b_w as coef_wind_speed_max, sqrt(mse) as rmse, 1 - mse / var_y as r2,
       b0 + b_p * 10 + b_s * 8 + b_w * 15 as what_if
from fit, test
"""

MAY_FEATURE_CORRELATIONS_SQL = CLEAN_MAY_ROWS + """
, pairs as (
  select 'precipitation_hours' as x, 'sunshine_duration' as y, count(*) as rows,
         corr(precipitation_hours::double, sunshine_duration::double) as c from may
  union all select 'precipitation_hours', 'wind_speed_max', count(*), corr(precipitation_hours::double, wind_speed_max::double) from may
  union all select 'precipitation_hours', 'evapotranspiration', count(*), corr(precipitation_hours::double, evapotranspiration::double) from may
  union all select 'sunshine_duration', 'wind_speed_max', count(*), corr(sunshine_duration::double, wind_speed_max::double) from may
  union all select 'sunshine_duration', 'evapotranspiration', count(*), corr(sunshine_duration::double, evapotranspiration::double) from may
  union all select 'wind_speed_max', 'evapotranspiration', count(*), corr(wind_speed_max::double, evapotranspiration::double) from may
)
select x, y, rows, case when rows >= 2 and not isnan(c) then c end as correlation from pairs
"""

MONTHLY_EVAPOTRANSPIRATION_MODELS_SQL = """
with clean as (
  select o.*, case when regexp_matches(o.date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                   then try_strptime(o.date, '%m/%d/%Y')::date end as d
  from observations o left join locations l using (location_id)
), rows as (
  select month(d)::integer as month, * from clean
  where d is not null
    and precipitation_hours is not null and not isnan(precipitation_hours)
    and sunshine_duration is not null and not isnan(sunshine_duration)
    and wind_speed_max is not null and not isnan(wind_speed_max)
    and evapotranspiration is not null and not isnan(evapotranspiration)
)""" + f"""
, moments as (select month, {_MOMENTS} from rows group by month)
, fit as (select *, m_y - b_p * m_p - b_s * m_s - b_w * m_w as b0 from ({_SOLVED}))
select month, n as rows, b0 as intercept, b_p as coef_precipitation_hours, b_s as coef_sunshine_duration,
       b_w as coef_wind_speed_max, (b_p * c_py + b_s * c_sy + b_w * c_wy) / c_yy as r2
from fit
"""

MAY_MODEL_HOLDOUT_METRICS_BY_DISTRICT_SQL = CLEAN_MAY_ROWS + f"""
, moments as (select {_MOMENTS} from may where not held_out)
, fit as (select *, m_y - b_p * m_p - b_s * m_s - b_w * m_w as b0 from ({_SOLVED}))
, err as (
  select city_name, (b0 + b_p * precipitation_hours + b_s * sunshine_duration + b_w * wind_speed_max) - evapotranspiration::double as e
  from may, fit where held_out
)
select city_name as district, count(*) as test_rows, sqrt(avg(e * e)) as rmse, avg(e) as bias from err group by city_name
"""

EVAPOTRANSPIRATION_RESIDUAL_OUTLIERS_SQL = f"""
with rows as (
  select location_id, case when regexp_matches(date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                           then try_strptime(date, '%m/%d/%Y')::date end as d,
         source_file, line_no, precipitation_hours, sunshine_duration, wind_speed_max, evapotranspiration
  from observations
), may as (
  select * from rows where month(d) = 5
    and precipitation_hours is not null and not isnan(precipitation_hours)
    and sunshine_duration is not null and not isnan(sunshine_duration)
    and wind_speed_max is not null and not isnan(wind_speed_max)
    and evapotranspiration is not null and not isnan(evapotranspiration)
), moments as (select {_MOMENTS} from may)
, fit as (select *, m_y - b_p * m_p - b_s * m_s - b_w * m_w as b0,
                 sqrt(greatest(c_yy - (b_p * c_py + b_s * c_sy + b_w * c_wy), 0)) as s
          from ({_SOLVED}))
, scored as (
  select location_id, d as date, source_file, line_no, evapotranspiration::double as evapotranspiration,
         b0 + b_p * precipitation_hours + b_s * sunshine_duration + b_w * wind_speed_max as prediction, s
  from may, fit
)
select location_id, date, source_file, line_no, evapotranspiration, prediction, evapotranspiration - prediction as residual
from scored where abs(evapotranspiration - prediction) > 3 * s
"""
