"""Reference SQL for the jobs in ``cellcast.jobs``, written for DuckDB.

Each constant states, in plain SQL over the tables registered as views
under their own names, what the job of the same name returns. The tests
run both and compare the rows. The SQL is written independently of the
Spark code: the geohash here extracts one interleaved bit at a time
instead of using lookup tables, and weighted means are taken over the
expanded rows instead of per-cell counts.
"""

from __future__ import annotations

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _bits(p: int) -> tuple[int, int]:
    lat_bits = (5 * p) // 2
    return 5 * p - lat_bits, lat_bits


def _axis(v: str, span: float, bits: int) -> str:
    w = span / (1 << bits)
    q = f"CAST(floor({v} / {w!r}) AS BIGINT)"
    corrected = (
        f"(CASE WHEN {v} < {q} * {w!r} THEN {q} - 1 "
        f"WHEN {v} >= ({q} + 1) * {w!r} THEN {q} + 1 ELSE {q} END)"
    )
    return f"least({corrected} + {1 << (bits - 1)}, {(1 << bits) - 1})"


def _ok(lat: str, lng: str) -> str:
    return (
        f"({lat} IS NOT NULL AND {lng} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lng}) "
        f"AND {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180)"
    )


def _text(x: str, y: str, p: int) -> str:
    nx, ny = _bits(p)
    chars = []
    for i in range(p):
        terms = []
        for j in range(5):
            k = 5 * i + j
            if k % 2 == 0:
                bit = f"(({x} >> {nx - 1 - k // 2}) & 1)"
            else:
                bit = f"(({y} >> {ny - 1 - k // 2}) & 1)"
            terms.append(f"({bit} << {4 - j})")
        chars.append(f"substr('{ALPHABET}', CAST({' + '.join(terms)} AS INTEGER) + 1, 1)")
    return " || ".join(chars)


def geohash_ctes(src: str, lat: str, lng: str, p: int, name: str) -> str:
    """CTEs ``<name>_xy`` and ``<name>`` adding column geohash to table ``src``."""
    nx, ny = _bits(p)
    return (
        f"{name}_xy AS (SELECT *, CASE WHEN {_ok(lat, lng)} THEN {_axis(lng, 360.0, nx)} END AS _gx, "
        f"CASE WHEN {_ok(lat, lng)} THEN {_axis(lat, 180.0, ny)} END AS _gy FROM {src}), "
        f"{name} AS (SELECT * EXCLUDE (_gx, _gy), CASE WHEN _gx IS NOT NULL THEN {_text('_gx', '_gy', p)} END "
        f"AS geohash FROM {name}_xy)"
    )


def _parse(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"OR {t} IN ('NaN', 'Infinity', '+Infinity', '-Infinity') THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _valid_date(d: str) -> str:
    return f"coalesce(regexp_matches({d}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST({d} AS DATE) IS NOT NULL, false)"


QUERY_TEXT = (
    "CASE WHEN Address IS NULL AND City IS NULL AND Country IS NULL THEN NULL "
    "ELSE concat_ws(', ', Address, City, Country) END"
)

PARSED = (
    f"parsed AS (SELECT Id, Name, Address, City, Country, {_parse('Latitude')} AS Latitude, "
    f"{_parse('Longitude')} AS Longitude, {QUERY_TEXT} AS query FROM hotel_rows)"
)

REPAIRED = (
    "repaired AS (SELECT p.Id, p.Name, p.Address, p.City, p.Country, "
    "coalesce(p.Latitude, g.lat) AS Latitude, coalesce(p.Longitude, g.lng) AS Longitude, "
    "p.query, p.Latitude AS own_lat, p.Longitude AS own_lng FROM parsed p LEFT JOIN geocode_lookup g "
    "ON g.query = p.query AND (p.Latitude IS NULL OR p.Longitude IS NULL))"
)

HOTEL_COLS = "Id, Name, Address, City, Country, Latitude, Longitude"


def _tagged(p: int = 4) -> str:
    return f"{PARSED}, {REPAIRED}, {geohash_ctes(f'(SELECT {HOTEL_COLS} FROM repaired)', 'Latitude', 'Longitude', p, 'tagged')}"


def _kept(p: int = 4, src: str = "weather_readings", name: str = "kept") -> str:
    return (
        f"{geohash_ctes(src, 'lat', 'lng', p, name + '_all')}, "
        f"{name} AS (SELECT * FROM {name}_all WHERE geohash IS NOT NULL AND {_valid_date('wthr_date')})"
    )


def _exact_avg(c: str) -> str:
    """Mean through an exact decimal sum; NaN when any value is NaN."""
    return (
        f"CASE WHEN bool_or(isnan({c})) THEN CAST('NaN' AS DOUBLE) "
        f"ELSE CAST(avg(TRY_CAST({c} AS DECIMAL(38, 10))) AS DOUBLE) END"
    )


def _rollup(p: int = 4, src: str = "weather_readings", name: str = "rollup") -> str:
    return (
        f"{_kept(p, src, name + '_kept')}, {name} AS (SELECT wthr_date, geohash, {_exact_avg('avg_tmpr_f')} AS avg_tmpr_f, "
        f"{_exact_avg('avg_tmpr_c')} AS avg_tmpr_c, min({{'lat': lat, 'lng': lng}}) AS _p FROM {name}_kept GROUP BY wthr_date, geohash)"
    )


ROLLUP_COLS = "wthr_date, geohash, avg_tmpr_f, avg_tmpr_c, _p.lat AS lat, _p.lng AS lng"

ENRICHED_COLS = (
    "r.geohash, r.wthr_date, r.avg_tmpr_f, r.avg_tmpr_c, r._p.lat AS lat, r._p.lng AS lng, "
    "h.Id, h.Name, h.Address, h.City, h.Country, h.Latitude, h.Longitude"
)


def _enriched(year_filter: str = "WHERE year = 2016") -> str:
    return (
        f"{_tagged()}, {_rollup(4, f'(SELECT * FROM weather_readings {year_filter})')}, "
        f"enriched AS (SELECT {ENRICHED_COLS} FROM rollup r LEFT JOIN tagged h ON h.geohash = r.geohash)"
    )


COORDINATE_COERCION_SQL = f"WITH {PARSED} SELECT {HOTEL_COLS} FROM parsed"

INCOMPLETE_HOTELS_SQL = f"WITH {PARSED} SELECT {HOTEL_COLS}, query FROM parsed WHERE Latitude IS NULL OR Longitude IS NULL"

HOTEL_ADDRESS_QUERY_SQL = f"SELECT Id, Address, City, Country, {QUERY_TEXT} AS query FROM hotel_rows"

GEOCODE_REQUEST_BATCH_SQL = (
    f"WITH {PARSED} SELECT query, count(*) AS rows, count(DISTINCT Id) AS ids FROM parsed "
    "WHERE (Latitude IS NULL OR Longitude IS NULL) AND query IS NOT NULL GROUP BY query"
)

GEOCODE_LOOKUP_RESOLVE_SQL = (
    f"WITH {PARSED}, q AS (SELECT DISTINCT query FROM parsed WHERE (Latitude IS NULL OR Longitude IS NULL) "
    "AND query IS NOT NULL) SELECT q.query, "
    "CASE WHEN g.lat IS NOT NULL AND g.lng IS NOT NULL THEN g.lat END AS lat, "
    "CASE WHEN g.lat IS NOT NULL AND g.lng IS NOT NULL THEN g.lng END AS lng, "
    "CASE WHEN g.lat IS NOT NULL AND g.lng IS NOT NULL THEN 'ok' ELSE 'not_found' END AS status "
    "FROM q LEFT JOIN geocode_lookup g ON g.query = q.query"
)

_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"

GEOCODE_RESPONSE_PARSE_SQL = (
    "WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM geocode_responses), "
    "c AS (SELECT query, requested_at, http_status, jbody, "
    "CASE WHEN http_status <> 200 THEN 'error' "
    "WHEN jbody IS NULL THEN 'malformed' "
    f"WHEN coalesce(json_type(json_extract(jbody, '$.results[0].geometry.lat')) IN {_NUM_TYPES}, false) "
    f"AND coalesce(json_type(json_extract(jbody, '$.results[0].geometry.lng')) IN {_NUM_TYPES}, false) THEN 'ok' "
    "ELSE 'not_found' END AS outcome FROM v) "
    "SELECT query, requested_at, http_status, "
    "CASE WHEN outcome = 'ok' THEN CAST(json_extract(jbody, '$.results[0].geometry.lat') AS DOUBLE) END AS lat, "
    "CASE WHEN outcome = 'ok' THEN CAST(json_extract(jbody, '$.results[0].geometry.lng') AS DOUBLE) END AS lng, "
    "outcome FROM c"
)

GEOCODE_FAILURE_REPORT_SQL = (
    f"WITH parsed_calls AS ({GEOCODE_RESPONSE_PARSE_SQL}), "
    "last AS (SELECT query, max(requested_at) AS last_at FROM parsed_calls GROUP BY query) "
    "SELECT p.query, count(*) AS calls, count(*) FILTER (WHERE outcome = 'ok') AS ok_calls, "
    "min(requested_at) AS first_at, max(requested_at) AS last_at, "
    "min(outcome) FILTER (WHERE p.requested_at = l.last_at) AS last_outcome, "
    "count(*) FILTER (WHERE outcome = 'ok') > 0 AS resolved "
    "FROM parsed_calls p JOIN last l ON l.query = p.query GROUP BY p.query"
)

GEOCODE_CACHE_UPSERT_SQL = (
    f"WITH parsed_calls AS ({GEOCODE_RESPONSE_PARSE_SQL}), "
    "ranked AS (SELECT query, lat, lng, requested_at, row_number() OVER (PARTITION BY query "
    "ORDER BY requested_at DESC, lat, lng) AS rn FROM parsed_calls WHERE outcome = 'ok'), "
    "upd AS (SELECT * FROM ranked WHERE rn = 1) "
    "SELECT coalesce(u.query, b.query) AS query, "
    "CASE WHEN u.query IS NOT NULL THEN u.lat ELSE b.lat END AS lat, "
    "CASE WHEN u.query IS NOT NULL THEN u.lng ELSE b.lng END AS lng, "
    "CASE WHEN u.query IS NOT NULL THEN 'response' ELSE 'lookup' END AS source, "
    "u.requested_at AS updated_at FROM geocode_lookup b FULL JOIN upd u ON u.query = b.query"
)

HOTEL_COORDINATE_REPAIR_SQL = f"WITH {PARSED}, {REPAIRED} SELECT {HOTEL_COLS} FROM repaired"

COORDINATE_SOURCE_REPORT_SQL = (
    f"WITH {PARSED}, {REPAIRED} SELECT Id, query, Latitude, Longitude, "
    "CASE WHEN own_lat IS NOT NULL THEN 'own' WHEN Latitude IS NOT NULL THEN 'geocoder' ELSE 'missing' END AS lat_source, "
    "CASE WHEN own_lng IS NOT NULL THEN 'own' WHEN Longitude IS NOT NULL THEN 'geocoder' ELSE 'missing' END AS lng_source "
    "FROM repaired"
)

COORDINATE_AUDIT_SQL = (
    f"WITH {_tagged()}, both_sides AS (SELECT r.*, t.geohash FROM (SELECT row_number() OVER () AS rid, * FROM repaired) r "
    "JOIN (SELECT row_number() OVER () AS rid, geohash FROM tagged) t ON t.rid = r.rid) "
    "SELECT count(*) AS total, count(*) FILTER (WHERE own_lat IS NULL OR own_lng IS NULL) AS incomplete_before, "
    "count(*) FILTER (WHERE Latitude IS NULL OR Longitude IS NULL) AS incomplete_after, "
    "count(*) FILTER (WHERE geohash IS NULL) AS no_cell_after FROM both_sides"
)

HOTEL_GEOHASH_SQL = f"WITH {_tagged()} SELECT {HOTEL_COLS}, geohash FROM tagged"

WEATHER_GEOHASH_SQL = f"WITH {geohash_ctes('weather_readings', 'lat', 'lng', 4, 'w')} SELECT * FROM w"

WEATHER_CELL_DAY_ROLLUP_SQL = f"WITH {_rollup()} SELECT {ROLLUP_COLS} FROM rollup"

CELL_JOIN_RAW_SQL = (
    f"WITH {_tagged()}, {geohash_ctes('weather_readings', 'lat', 'lng', 4, 'w')} "
    "SELECT w.geohash, w.wthr_date, w.lat, w.lng, w.avg_tmpr_f, w.avg_tmpr_c, "
    "h.Id, h.Name, h.Address, h.City, h.Country, h.Latitude, h.Longitude "
    "FROM w LEFT JOIN tagged h ON h.geohash = w.geohash"
)

WEATHER_DISTINCT_DATES_SQL = (
    f"SELECT wthr_date, count(*) AS readings, {_valid_date('wthr_date')} AS valid "
    "FROM weather_readings WHERE wthr_date IS NOT NULL GROUP BY wthr_date"
)

ENRICHED_DATE_SLICE_SQL = f"WITH {_enriched()} SELECT * FROM enriched WHERE wthr_date = '2016-10-02'"

HOTEL_WEATHER_ENRICH_SQL = (
    f"WITH {_enriched()} SELECT *, substr(wthr_date, 1, 4) AS year, substr(wthr_date, 6, 2) AS month, "
    "substr(wthr_date, 9, 2) AS day FROM enriched"
)

WEATHER_READING_VALIDATION_SQL = (
    "SELECT * FROM (SELECT *, CASE "
    f"WHEN NOT {_valid_date('wthr_date')} THEN 'bad_date' "
    "WHEN lat IS NULL OR lng IS NULL THEN 'no_point' "
    "WHEN isnan(lat) OR isnan(lng) OR lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180 THEN 'bad_point' "
    "END AS reason FROM weather_readings) WHERE reason IS NOT NULL"
)

HOTEL_ROW_VALIDATION_SQL = (
    f"WITH {PARSED}, {REPAIRED} SELECT * FROM (SELECT {HOTEL_COLS}, CASE "
    "WHEN (Latitude IS NULL OR Longitude IS NULL) AND query IS NULL THEN 'no_query' "
    "WHEN Latitude IS NULL OR Longitude IS NULL THEN 'not_geocoded' "
    "WHEN isnan(Latitude) OR isnan(Longitude) OR Latitude NOT BETWEEN -90 AND 90 "
    "OR Longitude NOT BETWEEN -180 AND 180 THEN 'bad_point' END AS reason FROM repaired) WHERE reason IS NOT NULL"
)

WEATHER_DUPLICATE_READINGS_SQL = (
    "SELECT wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c, year, month, day, count(*) AS copies "
    "FROM weather_readings GROUP BY ALL HAVING count(*) >= 2"
)

WEATHER_LATE_ARRIVALS_SQL = (
    "SELECT * FROM (SELECT wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c, make_date(year, month, day) AS filed, "
    "CAST(date_diff('day', CAST(wthr_date AS DATE), make_date(year, month, day)) AS INTEGER) AS days_late "
    f"FROM weather_readings WHERE {_valid_date('wthr_date')}) WHERE days_late >= 1"
)

HOTEL_ID_CONFLICTS_SQL = (
    "WITH d AS (SELECT Id, Name, Address, City, Country, Latitude, Longitude, count(*) AS copies "
    "FROM hotel_rows WHERE Id IS NOT NULL GROUP BY ALL) "
    "SELECT Id, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows, "
    "list_sort(list_distinct(list(Name) FILTER (WHERE Name IS NOT NULL))) AS names "
    "FROM d GROUP BY Id HAVING count(*) >= 2"
)

HOTEL_DEDUP_SQL = "SELECT DISTINCT * FROM hotel_rows"

GEOCODE_DISAGREEMENT_SQL = (
    f"WITH {PARSED} SELECT p.Id, p.query, p.Latitude, p.Longitude, g.lat, g.lng, "
    "2 * 6371.0088 * asin(least(sqrt(pow(sin(radians(g.lat - p.Latitude) / 2), 2) + cos(radians(p.Latitude)) "
    "* cos(radians(g.lat)) * pow(sin(radians(g.lng - p.Longitude) / 2), 2)), 1)) AS distance_km "
    "FROM parsed p JOIN geocode_lookup g ON g.query = p.query "
    "WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL AND p.Latitude IS NOT NULL AND p.Longitude IS NOT NULL "
    "AND NOT isnan(p.Latitude) AND NOT isnan(p.Longitude) AND p.Latitude BETWEEN -90 AND 90 "
    "AND p.Longitude BETWEEN -180 AND 180"
)

CITY_CENTROID_FALLBACK_SQL = (
    f"WITH {PARSED}, {REPAIRED}, c AS (SELECT City, Country, avg(Latitude) AS clat, avg(Longitude) AS clng "
    "FROM repaired WHERE City IS NOT NULL AND Country IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL "
    "AND NOT isnan(Latitude) AND NOT isnan(Longitude) AND Latitude BETWEEN -90 AND 90 "
    "AND Longitude BETWEEN -180 AND 180 GROUP BY City, Country) "
    "SELECT r.Id, r.Name, r.Address, r.City, r.Country, coalesce(r.Latitude, c.clat) AS Latitude, "
    "coalesce(r.Longitude, c.clng) AS Longitude, "
    "coalesce((r.Latitude IS NULL AND c.clat IS NOT NULL) OR (r.Longitude IS NULL AND c.clng IS NOT NULL), false) AS filled "
    "FROM repaired r LEFT JOIN c ON c.City = r.City AND c.Country = r.Country"
)

HOTEL_CELL_DENSITY_SQL = (
    f"WITH {_tagged()}, placed AS (SELECT * FROM tagged WHERE geohash IS NOT NULL) "
    "SELECT geohash, count(*) AS hotel_rows, count(DISTINCT Id) AS distinct_ids, "
    "count(*) / (SELECT count(*) FROM placed) AS share FROM placed GROUP BY geohash"
)

GEOHASH_CELL_BOUNDS_SQL = (
    f"WITH {_tagged()}, {geohash_ctes('weather_readings', 'lat', 'lng', 4, 'w')}, "
    "rc AS (SELECT geohash, count(*) AS readings FROM w WHERE geohash IS NOT NULL GROUP BY geohash), "
    "hc AS (SELECT geohash, count(*) AS hotels FROM tagged WHERE geohash IS NOT NULL GROUP BY geohash), "
    "cells AS (SELECT coalesce(rc.geohash, hc.geohash) AS geohash, coalesce(readings, 0) AS readings, "
    "coalesce(hotels, 0) AS hotels FROM rc FULL JOIN hc ON hc.geohash = rc.geohash), "
    "bits AS (SELECT *, ("
    + " + ".join(
        f"(CAST(instr('{ALPHABET}', substr(geohash, {i + 1}, 1)) - 1 AS BIGINT) << {5 * (3 - i)})" for i in range(4)
    )
    + ") AS code FROM cells), "
    "xy AS (SELECT *, "
    + " + ".join(f"(((code >> {19 - 2 * b}) & 1) << {9 - b})" for b in range(10))
    + " AS gx, "
    + " + ".join(f"(((code >> {18 - 2 * b}) & 1) << {9 - b})" for b in range(10))
    + " AS gy FROM bits) "
    "SELECT geohash, gy * 0.17578125 - 90 AS south, (gy + 1) * 0.17578125 - 90 AS north, "
    "gx * 0.3515625 - 180 AS west, (gx + 1) * 0.3515625 - 180 AS east, "
    "(gy + 0.5) * 0.17578125 - 90 AS center_lat, (gx + 0.5) * 0.3515625 - 180 AS center_lng, "
    "readings, hotels FROM xy"
)

CELL_DAY_READING_COUNTS_SQL = (
    f"WITH {_kept()} SELECT wthr_date, geohash, count(*) AS readings, count(DISTINCT (lat, lng)) AS points, "
    "count(*) FILTER (WHERE avg_tmpr_f IS NULL) AS null_f, count(*) FILTER (WHERE avg_tmpr_c IS NULL) AS null_c "
    "FROM kept GROUP BY wthr_date, geohash"
)

WEATHER_POINT_CATALOG_SQL = (
    f"WITH {_kept()}, per_day AS (SELECT lat, lng, wthr_date, min(geohash) AS geohash, count(*) AS n FROM kept "
    "GROUP BY lat, lng, wthr_date) SELECT lat, lng, min(geohash) AS geohash, min(wthr_date) AS first_date, "
    "max(wthr_date) AS last_date, count(*) AS days, sum(n)::BIGINT AS readings, max(n) AS per_day_max "
    "FROM per_day GROUP BY lat, lng"
)

WEATHER_MONTHLY_CELL_MEAN_SQL = (
    f"WITH {_kept()} SELECT substr(wthr_date, 1, 7) AS month, geohash, count(*) AS readings, "
    f"count(DISTINCT wthr_date) AS days, {_exact_avg('avg_tmpr_f')} AS mean_f, {_exact_avg('avg_tmpr_c')} AS mean_c "
    "FROM kept GROUP BY 1, 2"
)

WEATHER_RESEND_CHANGES_SQL = (
    f"WITH {_rollup(4, 'weather_readings', 'old_r')}, {_rollup(4, 'weather_resend', 'new_r')}, "
    "o AS (SELECT * FROM old_r WHERE wthr_date IN (SELECT wthr_date FROM new_r)) "
    "SELECT coalesce(o.wthr_date, n.wthr_date) AS wthr_date, coalesce(o.geohash, n.geohash) AS geohash, "
    "o.avg_tmpr_f AS old_f, o.avg_tmpr_c AS old_c, n.avg_tmpr_f AS new_f, n.avg_tmpr_c AS new_c, "
    "CASE WHEN o.geohash IS NULL THEN 'added' WHEN n.geohash IS NULL THEN 'removed' "
    "WHEN o.avg_tmpr_f IS NOT DISTINCT FROM n.avg_tmpr_f AND o.avg_tmpr_c IS NOT DISTINCT FROM n.avg_tmpr_c "
    "THEN 'same' ELSE 'changed' END AS change "
    "FROM o FULL JOIN n_r_placeholder"
).replace("n_r_placeholder", "new_r n ON n.wthr_date = o.wthr_date AND n.geohash = o.geohash")

CELL_TEMPERATURE_EXTREMES_SQL = (
    f"WITH {_rollup()}, u AS (SELECT * FROM rollup WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)) "
    "SELECT geohash, arg_min(wthr_date, (-avg_tmpr_c, wthr_date)) AS hottest_date, max(avg_tmpr_c) AS hottest_c, "
    "arg_min(wthr_date, (avg_tmpr_c, wthr_date)) AS coldest_date, min(avg_tmpr_c) AS coldest_c, count(*) AS days "
    "FROM u GROUP BY geohash"
)

TOP_HOT_CELLS_PER_DAY_SQL = (
    f"WITH {_rollup()}, r AS (SELECT wthr_date, CAST(row_number() OVER (PARTITION BY wthr_date "
    "ORDER BY avg_tmpr_c DESC, geohash) AS INTEGER) AS rank, geohash, avg_tmpr_c FROM rollup "
    "WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)) SELECT * FROM r WHERE rank <= 10"
)

CELL_ROLLING_7DAY_MEAN_SQL = (
    f"WITH {_rollup()} SELECT geohash, wthr_date, "
    "CAST(count(*) OVER w AS INTEGER) AS days7, avg(avg_tmpr_f) OVER w AS mean7_f, avg(avg_tmpr_c) OVER w AS mean7_c "
    "FROM rollup WINDOW w AS (PARTITION BY geohash ORDER BY CAST(wthr_date AS DATE) "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)

CELL_DAY_OVER_DAY_CHANGE_SQL = (
    f"WITH {_rollup()} SELECT geohash, wthr_date, lag(wthr_date) OVER w AS prev_date, "
    "CAST(date_diff('day', CAST(lag(wthr_date) OVER w AS DATE), CAST(wthr_date AS DATE)) AS INTEGER) AS gap_days, "
    "avg_tmpr_c - lag(avg_tmpr_c) OVER w AS change_c FROM rollup WINDOW w AS (PARTITION BY geohash ORDER BY wthr_date)"
)

CELL_TEMPERATURE_ANOMALIES_SQL = (
    f"WITH {_rollup()}, u AS (SELECT * FROM rollup WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)), "
    "s AS (SELECT geohash, avg(avg_tmpr_c) AS mu, stddev_samp(avg_tmpr_c) AS sigma, count(*) AS n FROM u GROUP BY geohash) "
    "SELECT u.geohash, u.wthr_date, u.avg_tmpr_c, s.mu, s.sigma, (u.avg_tmpr_c - s.mu) / s.sigma AS z "
    "FROM u JOIN s ON s.geohash = u.geohash WHERE s.n >= 3 AND s.sigma > 0 AND abs(u.avg_tmpr_c - s.mu) > 3 * s.sigma"
)

CELL_COVERAGE_DAILY_SQL = (
    f"WITH {_enriched('')} SELECT wthr_date, count(DISTINCT geohash) AS cells, "
    "count(DISTINCT geohash) FILTER (WHERE Latitude IS NOT NULL) AS cells_with_hotels, "
    "count(*) FILTER (WHERE Latitude IS NOT NULL) AS hotel_rows FROM enriched GROUP BY wthr_date"
)

COUNTRY_DAILY_TEMPERATURE_SQL = (
    f"WITH {_enriched('')} SELECT Country, wthr_date, count(*) AS hotels, avg(avg_tmpr_f) AS mean_f, "
    "avg(avg_tmpr_c) AS mean_c FROM enriched WHERE Latitude IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2"
)

HOTEL_MONTHLY_TEMPERATURE_SQL = (
    f"WITH {_enriched('')}, d AS (SELECT DISTINCT Id, geohash, wthr_date, avg_tmpr_f, avg_tmpr_c FROM enriched "
    "WHERE Id IS NOT NULL) SELECT Id, substr(wthr_date, 1, 7) AS month, count(DISTINCT wthr_date) AS days, "
    "avg(avg_tmpr_f) AS mean_f, avg(avg_tmpr_c) AS mean_c FROM d GROUP BY 1, 2"
)

_DEDUP_TAGGED = _tagged().replace("FROM hotel_rows)", "FROM (SELECT DISTINCT * FROM hotel_rows))", 1)

HOTEL_DAILY_TEMPERATURE_SQL = (
    f"WITH {_DEDUP_TAGGED}, {_rollup()} SELECT h.Id, h.Name, h.geohash, r.wthr_date, r.avg_tmpr_f, r.avg_tmpr_c "
    "FROM tagged h JOIN rollup r ON r.geohash = h.geohash"
)

HOTELS_WITHOUT_WEATHER_SQL = (
    f"WITH {_tagged()}, {_rollup()}, d AS (SELECT DISTINCT * FROM tagged) "
    "SELECT d.*, CASE WHEN d.geohash IS NULL THEN 'no_cell' ELSE 'no_weather' END AS reason FROM d "
    "WHERE d.geohash IS NULL OR d.geohash NOT IN (SELECT geohash FROM rollup)"
)


def _levels() -> str:
    parts = []
    for p in (2, 3, 4):
        parts.append(
            f"SELECT {p} AS precision, wthr_date, geohash, avg_tmpr_f, avg_tmpr_c, _p.lat AS lat, _p.lng AS lng "
            f"FROM rollup{p}"
        )
    return " UNION ALL ".join(parts)


MULTI_PRECISION_ROLLUP_SQL = (
    f"WITH {_rollup(2, 'weather_readings', 'rollup2')}, {_rollup(3, 'weather_readings', 'rollup3')}, "
    f"{_rollup(4, 'weather_readings', 'rollup4')} {_levels()}"
)


def _sweep() -> str:
    ctes, selects = [], []
    for p in (3, 4, 5, 6):
        ctes.append(geohash_ctes("(SELECT * FROM repaired)", "Latitude", "Longitude", p, f"h{p}"))
        ctes.append(_rollup(p, "weather_readings", f"r{p}"))
        ctes.append(
            f"e{p} AS (SELECT r.geohash AS rg, r.wthr_date, h.rid FROM r{p} r "
            f"LEFT JOIN (SELECT *, row_number() OVER () AS rid FROM h{p}) h ON h.geohash = r.geohash)"
        )
        selects.append(
            f"SELECT {p} AS precision, (SELECT count(*) FROM r{p}) AS cell_days, count(*) AS enriched_rows, "
            f"count(rid) AS matched_rows, count(DISTINCT rid) AS hotel_rows_covered FROM e{p}"
        )
    return f"WITH {PARSED}, {REPAIRED}, " + ", ".join(ctes) + " " + " UNION ALL ".join(selects)


GEOHASH_PRECISION_SWEEP_SQL = _sweep()

_YMD = "substr(wthr_date, 1, 4) AS year, substr(wthr_date, 6, 2) AS month, substr(wthr_date, 9, 2) AS day"

ENRICHED_DAILY_WRITE_SQL = HOTEL_WEATHER_ENRICH_SQL

ENRICH_RESTART_AFTER_STOP_SQL = HOTEL_WEATHER_ENRICH_SQL

WEATHER_STREAM_ENRICH_SQL = f"WITH {_enriched('')} SELECT *, {_YMD} FROM enriched"

ENRICHED_INCREMENTAL_REFRESH_SQL = (
    f"WITH {_enriched('WHERE make_date(year, month, day) <= DATE ' + chr(39) + '2017-01-03' + chr(39))} "
    f"SELECT *, {_YMD} FROM enriched"
)

ENRICHED_DAY_REWRITE_SQL = (
    f"WITH {_tagged()}, {_rollup(4, '(SELECT * FROM weather_readings WHERE year = 2016)', 'r1')}, "
    f"{_rollup(4, '(SELECT * FROM weather_resend WHERE year = 2016)', 'r2')}, "
    f"e1 AS (SELECT {ENRICHED_COLS} FROM r1 r LEFT JOIN tagged h ON h.geohash = r.geohash), "
    f"e2 AS (SELECT {ENRICHED_COLS} FROM r2 r LEFT JOIN tagged h ON h.geohash = r.geohash), "
    "e AS (SELECT * FROM e1 WHERE wthr_date NOT IN (SELECT wthr_date FROM e2) UNION ALL SELECT * FROM e2) "
    f"SELECT *, {_YMD} FROM e"
)

ENRICHED_OUTPUT_AUDIT_SQL = (
    f"WITH {_enriched()} SELECT wthr_date, count(*) AS rows, count(Latitude) AS hotel_rows, "
    "count(DISTINCT geohash) AS cells, true AS ok FROM enriched GROUP BY wthr_date"
)

WEATHER_STREAM_CELL_DAY_MEAN_SQL = WEATHER_CELL_DAY_ROLLUP_SQL

WEATHER_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM weather_readings"

WEATHER_STREAM_QUARANTINE_SQL = (
    "SELECT *, CASE "
    f"WHEN NOT {_valid_date('wthr_date')} THEN 'bad_date' "
    "WHEN lat IS NULL OR lng IS NULL THEN 'no_point' "
    "WHEN isnan(lat) OR isnan(lng) OR lat NOT BETWEEN -90 AND 90 OR lng NOT BETWEEN -180 AND 180 THEN 'bad_point' "
    "END AS reason FROM weather_readings"
)

WEATHER_YEAR_SCAN_SQL = (
    "SELECT wthr_date, lat, lng, avg_tmpr_f, avg_tmpr_c, year, month, day FROM weather_readings WHERE year = 2016"
)

_VALID_POINT_LL = (
    "Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT isnan(Latitude) AND NOT isnan(Longitude) "
    "AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180"
)

HOTEL_NEAREST_READING_POINT_SQL = (
    f"WITH {PARSED}, {REPAIRED}, h AS (SELECT Id, Latitude, Longitude, row_number() OVER () AS rid FROM repaired "
    f"WHERE {_VALID_POINT_LL}), "
    "p AS (SELECT DISTINCT lat, lng FROM weather_readings WHERE lat IS NOT NULL AND lng IS NOT NULL "
    "AND NOT isnan(lat) AND NOT isnan(lng) AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180), "
    "d AS (SELECT h.rid, h.Id, h.Latitude, h.Longitude, p.lat, p.lng, "
    "2 * 6371.0088 * asin(least(sqrt(pow(sin(radians(p.lat - h.Latitude) / 2), 2) + cos(radians(h.Latitude)) "
    "* cos(radians(p.lat)) * pow(sin(radians(p.lng - h.Longitude) / 2), 2)), 1)) AS distance_km FROM h, p) "
    "SELECT Id, Latitude, Longitude, arg_min(lat, (distance_km, lat, lng)) AS lat, "
    "arg_min(lng, (distance_km, lat, lng)) AS lng, min(distance_km) AS distance_km FROM d "
    "GROUP BY rid, Id, Latitude, Longitude"
)


def _finite(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))"


def _on_the_line(c: str) -> str:
    """A measure on date d: its own known value, or the line through its neighbours in time."""
    return (
        f"(SELECT CASE WHEN b.day = s.day THEN b.v ELSE b.v + (a.v - b.v) * (s.day - b.day) / (a.day - b.day) END "
        f"FROM (SELECT max(day) AS day, arg_max({c}, day) AS v FROM days WHERE geohash = s.geohash AND day <= s.day AND {_finite(c)}) b, "
        f"(SELECT min(day) AS day, arg_min({c}, day) AS v FROM days WHERE geohash = s.geohash AND day > s.day AND {_finite(c)}) a)"
    )


CELL_DAILY_SERIES_SQL = (
    f"WITH {_rollup()}, days AS (SELECT *, CAST(wthr_date AS DATE) AS day FROM rollup), "
    "s AS (SELECT geohash, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day "
    "FROM days GROUP BY geohash) "
    f"SELECT geohash, strftime(day, '%Y-%m-%d') AS wthr_date, {_on_the_line('avg_tmpr_f')} AS avg_tmpr_f, "
    f"{_on_the_line('avg_tmpr_c')} AS avg_tmpr_c, "
    "EXISTS (SELECT 1 FROM days d WHERE d.geohash = s.geohash AND d.day = s.day) AS has_readings FROM s"
)

# Every point is paired with every other point of its cell-day here.
WEATHER_POINT_DRIFT_SQL = (
    f"WITH {_kept()}, p AS (SELECT lat + 0.0 AS lat, lng + 0.0 AS lng, geohash, wthr_date, avg(avg_tmpr_c) AS c "
    f"FROM kept WHERE {_finite('avg_tmpr_c')} GROUP BY ALL), "
    "peers AS (SELECT p.lat, p.lng, p.geohash, p.wthr_date, any_value(p.c) AS c, avg(o.c) AS o FROM p JOIN p o "
    "ON o.geohash = p.geohash AND o.wthr_date = p.wthr_date AND (o.lat <> p.lat OR o.lng <> p.lng) GROUP BY ALL) "
    "SELECT lat, lng, geohash, count(*) AS days, avg(c) AS point_c, avg(o) AS peers_c, avg(c) - avg(o) AS diff_c "
    "FROM peers GROUP BY ALL"
)
