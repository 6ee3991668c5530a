"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same table as the job of the same name in
``riskframe.plans.jobs``, over the landed tables registered as views under
their own names. They are independent statements of the rules, used by the
tests to cross-check the Spark plans. The landed violations are in landing
order, which is also ``ingested_at`` order, so "first row per case" is
stated here as the earliest ``ingested_at``.
"""

from __future__ import annotations

# Clean violations: first landed row per case, normalised status.
_CLEAN = """
clean AS (
    SELECT * EXCLUDE (rn, status),
           coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))), 'unknown') AS status
    FROM (SELECT *, row_number() OVER (PARTITION BY case_no ORDER BY ingested_at) AS rn FROM violations)
    WHERE rn = 1
)"""

# Keyed violations: assembled, standardised address, ZIP and property key.
_KEYED = _CLEAN + """,
parts AS (
    SELECT *,
        CASE WHEN x1 IN ('', 'N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE x1 END AS p1,
        CASE WHEN x2 IN ('', 'N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE x2 END AS p2,
        CASE WHEN x3 IN ('', 'N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE x3 END AS p3,
        CASE WHEN z0 IN ('', 'N/A', 'NA', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE z0 END AS pz
    FROM (
        SELECT *,
            regexp_replace(trim(violation_stno), '^([0-9]+)\\.0$', '\\1') AS x1,
            trim(violation_street) AS x2,
            trim(violation_suffix) AS x3,
            trim(violation_zip) AS z0
        FROM clean
    )
),
std AS (
    SELECT *,
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(
            trim(regexp_replace(lower(coalesce(regexp_replace(concat_ws(' ', p1, p2, p3), '\\s+', ' ', 'g'), '')),
                                '[^a-z0-9]+', ' ', 'g')),
            '\\bavenue\\b', 'ave', 'g'), '\\bav\\b', 'ave', 'g'), '\\bstreet\\b', 'st', 'g'),
            '\\broad\\b', 'rd', 'g'), '\\bboulevard\\b', 'blvd', 'g'), '\\bdrive\\b', 'dr', 'g'),
            '\\bplace\\b', 'pl', 'g'), '\\bcourt\\b', 'ct', 'g'), '\\bterrace\\b', 'ter', 'g') AS st,
        regexp_replace(regexp_replace(coalesce(pz, ''), '^([0-9]+)\\.0$', '\\1'), '[^0-9]', '', 'g') AS zd,
        regexp_replace(lower(case_no), '[^a-z0-9]', '', 'g') AS case_key
    FROM parts
),
keyed AS (
    SELECT *,
        CASE WHEN st <> '' THEN st END AS violation_st,
        CASE WHEN zd <> '' THEN lpad(substr(zd, 1, 5), 5, '0') END AS violation_zip_std,
        CASE WHEN st <> '' AND zd <> '' THEN st || '|' || lpad(substr(zd, 1, 5), 5, '0')
             WHEN st <> '' THEN st
             ELSE case_key END AS property_key,
        CASE WHEN st <> '' AND zd <> '' THEN 'address_zip'
             WHEN st <> '' THEN 'address_only'
             ELSE 'case_no' END AS property_key_source
    FROM std
)"""

_SEVERITY = """CASE WHEN description IS NULL THEN 'uncategorized'
     WHEN regexp_matches(lower(description), 'administrative|certificate|code|documentation|inspection|occupancy|paperwork|permit|right of entry|sign|zoning') THEN 'low risk (proxy)'
     WHEN regexp_matches(lower(description), 'electrical|habitable|heat|infest|maintenance|mold|plumbing|rodent|sanitary|sewage|trash|ventilation|water') THEN 'medium risk (proxy)'
     WHEN regexp_matches(lower(description), 'collapse|danger|emergency|fire|hazard|life safety|structural|unsafe') THEN 'high risk (proxy)'
     ELSE 'uncategorized' END"""

STATUS_DISTRIBUTION = f"""
WITH {_CLEAN}
SELECT status, count(*) AS violation_count,
       100.0::DOUBLE * count(*) / (sum(count(*)) OVER ())::DOUBLE AS pct
FROM clean GROUP BY status
"""

YEARLY_VIOLATION_COUNTS = f"""
WITH {_CLEAN}
SELECT CAST(year(violdttm) AS INTEGER) AS year, count(*) AS violation_count
FROM clean WHERE violdttm IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_VIOLATION_COUNTS = f"""
WITH {_CLEAN}
SELECT CAST(month(violdttm) AS INTEGER) AS month, count(*) AS violation_count
FROM clean WHERE violdttm IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TOP_VIOLATION_TYPES = f"""
WITH {_CLEAN}
SELECT coalesce(description, 'unknown') AS violation_type, count(*) AS violation_count
FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 20
"""

# Ten most frequent descriptions; missing or blank (whitespace-only) ones left out.
TOP_NAMED_VIOLATION_TYPES = f"""
WITH {_CLEAN}
SELECT description AS violation_type, count(*) AS violation_count
FROM clean
WHERE description IS NOT NULL AND regexp_replace(description, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10
"""

CLASSIFY_VIOLATION_SEVERITY = f"""
WITH {_CLEAN}
SELECT case_no, {_SEVERITY} AS severity FROM clean
"""

SEVERITY_DISTRIBUTION = f"""
WITH {_CLEAN},
labelled AS (SELECT {_SEVERITY} AS severity FROM clean)
SELECT severity,
       CAST(list_position(['high risk (proxy)', 'medium risk (proxy)', 'low risk (proxy)', 'uncategorized', 'unknown'], severity) AS INTEGER) AS position,
       count(*) AS violation_count
FROM labelled GROUP BY severity ORDER BY position
"""

ASSIGN_PROPERTY_KEYS = f"""
WITH {_KEYED}
SELECT case_no, property_key, property_key_source FROM keyed
"""

TOP_PROPERTY_KEYS = f"""
WITH {_KEYED}
SELECT property_key, count(*) AS row_count FROM keyed GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 5
"""

KEY_DIAGNOSTICS = f"""
WITH {_KEYED},
per_key AS (SELECT property_key, count(*) AS n FROM keyed GROUP BY 1)
SELECT
    (SELECT count(*) FROM per_key) AS distinct_property_keys,
    round_even(100.0::DOUBLE * (SELECT count(*) FROM per_key WHERE n = 1) / (SELECT count(*) FROM per_key), 1) AS single_row_key_pct,
    round_even(100.0::DOUBLE * (SELECT count(*) FROM keyed WHERE property_key_source IN ('address_zip', 'address_only')) / (SELECT count(*) FROM keyed), 1) AS address_key_row_pct,
    round_even(100.0::DOUBLE * (SELECT count(*) FROM keyed WHERE property_key_source = 'case_no') / (SELECT count(*) FROM keyed), 1) AS case_key_row_pct
"""

DOMINANT_VIOLATION_TYPE = f"""
WITH {_KEYED},
counts AS (
    SELECT property_key, description, count(*) AS n FROM keyed
    WHERE description IS NOT NULL AND description <> '' GROUP BY 1, 2
),
ranked AS (
    SELECT property_key, description,
           row_number() OVER (PARTITION BY property_key ORDER BY n DESC, description ASC) AS r
    FROM counts
)
SELECT k.property_key, r.description AS primary_violation_type
FROM (SELECT DISTINCT property_key FROM keyed) k
LEFT JOIN ranked r ON r.property_key = k.property_key AND r.r = 1
"""

SEVERITY_PIVOT = f"""
WITH {_KEYED},
labelled AS (SELECT property_key, {_SEVERITY} AS severity FROM keyed)
SELECT property_key,
       count(*) FILTER (WHERE severity = 'high risk (proxy)') AS history_high_risk_violations,
       count(*) FILTER (WHERE severity = 'medium risk (proxy)') AS history_medium_risk_violations,
       count(*) FILTER (WHERE severity = 'low risk (proxy)') AS history_low_risk_violations,
       count(*) FILTER (WHERE severity = 'uncategorized') AS history_uncategorized_violations
FROM labelled GROUP BY property_key
"""

PROPERTY_FEATURES = f"""
WITH {_KEYED},
ref AS (SELECT max(violdttm) AS reference_date FROM keyed),
types AS (
    SELECT property_key, description, count(*) AS n FROM keyed
    WHERE description IS NOT NULL AND description <> '' GROUP BY 1, 2
),
top_type AS (
    SELECT property_key, description AS primary_violation_type FROM (
        SELECT *, row_number() OVER (PARTITION BY property_key ORDER BY n DESC, description ASC) AS r FROM types
    ) WHERE r = 1
),
agg AS (
    SELECT property_key,
        min(property_key_source) AS property_key_source,
        count(*) AS total_violations,
        count(*) FILTER (WHERE status IN ('open', 'pending', 'active')) AS open_violations,
        count(*) FILTER (WHERE status IN ('closed', 'resolved')) AS closed_violations,
        count(DISTINCT description) AS distinct_violation_types,
        min(violation_st) AS violation_st,
        min(violation_zip_std) AS violation_zip,
        min(violdttm) AS first_violation_date,
        max(violdttm) AS last_violation_date,
        count(*) FILTER (WHERE violdttm >= (SELECT reference_date FROM ref) - INTERVAL 365 DAY) AS recent_violation_count_365d
    FROM keyed GROUP BY property_key
)
SELECT a.property_key, a.property_key_source, a.total_violations, a.open_violations, a.closed_violations,
    a.distinct_violation_types, t.primary_violation_type, a.violation_st, a.violation_zip,
    a.first_violation_date, a.last_violation_date,
    CAST(coalesce(floor(date_diff('microsecond', a.first_violation_date, a.last_violation_date) / 86400000000.0), 0) AS BIGINT) AS active_span_days,
    round_even(a.total_violations / (greatest(coalesce(floor(date_diff('microsecond', a.first_violation_date, a.last_violation_date) / 86400000000.0), 0), 1) / 365.25) * 100, 0) / 100 AS violations_per_year,
    CAST(coalesce(floor(date_diff('microsecond', a.last_violation_date, (SELECT reference_date FROM ref)) / 86400000000.0), 0) AS BIGINT) AS days_since_last_violation,
    a.recent_violation_count_365d,
    (SELECT reference_date FROM ref) AS reference_date
FROM agg a LEFT JOIN top_type t USING (property_key)
"""

CENSUS_INDICATORS = """
WITH z AS (
    SELECT *,
        regexp_replace(regexp_replace(trim(coalesce(nullif(trim(zip_code_tabulation_area), ''),
                                                    nullif(regexp_extract(NAME, '([0-9]{5})', 1), ''), '')),
                                      '^([0-9]+)\\.0$', '\\1'), '[^0-9]', '', 'g') AS zd
    FROM census_zip
)
SELECT lpad(substr(zd, 1, 5), 5, '0') AS acs_zip,
    CASE WHEN B19013_001E >= 0 THEN B19013_001E END AS median_household_income,
    CASE WHEN B25064_001E >= 0 THEN B25064_001E END AS median_gross_rent,
    CASE WHEN B25003_001E > 0 THEN B25003_003E::DOUBLE / B25003_001E END AS renter_share,
    CASE WHEN B25002_001E > 0 THEN B25002_003E::DOUBLE / B25002_001E END AS vacancy_rate,
    CASE WHEN B01003_001E > 0 THEN (coalesce(B01001_007E, 0) + coalesce(B01001_008E, 0) + coalesce(B01001_009E, 0)
        + coalesce(B01001_010E, 0) + coalesce(B01001_031E, 0) + coalesce(B01001_032E, 0)
        + coalesce(B01001_033E, 0) + coalesce(B01001_034E, 0))::DOUBLE / B01003_001E END AS young_adult_share
FROM z WHERE zd <> ''
"""

STANDARDIZE_OWNER_NAMES = """
SELECT PID, OWNER,
    trim(regexp_replace(
        coalesce(trim(regexp_replace(lower(OWNER), '[^a-z0-9]+', ' ', 'g')), ''),
        '(?:^| )(?:(?:llc|inc|corp|corporation|co|company|lp|l p|llp|trust|trs)(?: |$))+$', '')) AS owner_clean
FROM assessments
"""

SELECT_REQUEST_BATCHES = """
SELECT * FROM service_requests
WHERE trim(source_resource_name) = 'NEW SYSTEM'
   OR TRY_CAST(nullif(regexp_extract(source_resource_name, '([0-9]{4})', 1), '') AS INTEGER) BETWEEN 2024 AND 2025
"""

DISTINCT_RENTAL_HISTORY = """
SELECT DISTINCT * FROM rental_history
"""

RECONCILE_PERMIT_SNAPSHOT = """
WITH expected AS (SELECT DISTINCT object_id FROM permit_inventory WHERE object_id IS NOT NULL),
landed AS (SELECT count(*) AS n, count(DISTINCT objectid) AS d FROM permits),
missing AS (SELECT count(*) AS m FROM expected WHERE object_id NOT IN (SELECT objectid FROM permits WHERE objectid IS NOT NULL))
SELECT (SELECT count(*) FROM expected) AS expected_ids, n AS landed_rows, d AS distinct_landed_ids,
       m AS missing_ids, n - d AS duplicate_rows, m = 0 AS published
FROM landed, missing
"""

CLEAN_VIOLATIONS = f"""
WITH {_CLEAN}
SELECT case_no, status, description, code, violation_stno, violation_street, violation_suffix, violation_zip,
       violator_name, violdttm, CASE WHEN status IN ('open', 'pending', 'active') THEN 1 ELSE 0 END AS is_open_violation
FROM clean
"""

# Standardised text: lower case, runs outside a-z0-9 to one space, trimmed; NULL gives ''.
_STD_TEXT = "coalesce(trim(regexp_replace(lower({x}), '[^a-z0-9]+', ' ', 'g')), '')"
# Standardised address: standardised text with whole-word street-type abbreviations.
_STD_ADDRESS = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(regexp_replace(regexp_replace(" + _STD_TEXT + ", "
    "'\\bavenue\\b', 'ave', 'g'), '\\bav\\b', 'ave', 'g'), '\\bstreet\\b', 'st', 'g'), '\\broad\\b', 'rd', 'g'), "
    "'\\bboulevard\\b', 'blvd', 'g'), '\\bdrive\\b', 'dr', 'g'), '\\bplace\\b', 'pl', 'g'), "
    "'\\bcourt\\b', 'ct', 'g'), '\\bterrace\\b', 'ter', 'g')"
)
# Five-digit ZIP: '.0' tail cut from all-digit text, other non-digits removed, first five, zero-padded.
_STD_ZIP = (
    "CASE WHEN regexp_replace(regexp_replace(trim(CAST({x} AS VARCHAR)), '^([0-9]+)\\.0$', '\\1'), '[^0-9]', '', 'g') = '' "
    "OR {x} IS NULL THEN '' ELSE lpad(substr(regexp_replace(regexp_replace(trim(CAST({x} AS VARCHAR)), "
    "'^([0-9]+)\\.0$', '\\1'), '[^0-9]', '', 'g'), 1, 5), 5, '0') END"
)

_CLEAN_PERMITS = """
clean_permits AS (
    SELECT objectid,
        CASE WHEN parcel_id IS NULL THEN ''
             WHEN parcel_id = floor(parcel_id) THEN CAST(CAST(parcel_id AS BIGINT) AS VARCHAR)
             ELSE regexp_replace(lower(CAST(parcel_id AS VARCHAR)), '[^a-z0-9]', '', 'g') END AS map_par_id,
        CASE WHEN property_id IS NULL THEN ''
             WHEN regexp_matches(trim(property_id), '^[0-9]+\\.0+$') THEN regexp_extract(trim(property_id), '^([0-9]+)\\.0+$', 1)
             ELSE regexp_replace(lower(trim(property_id)), '[^a-z0-9]', '', 'g') END AS pid,
        address AS permit_address,
        """ + _STD_ZIP.format(x="zip") + """ AS permit_zip,
        CASE WHEN """ + _STD_ADDRESS.format(x="address") + """ <> ''
             THEN concat_ws('|', """ + _STD_ADDRESS.format(x="address") + """, nullif(""" + _STD_ZIP.format(x="zip") + """, ''))
             END AS address_zip_key,
        CASE WHEN regexp_matches(trim(issued_date), '^[0-9]+$') THEN make_timestamp(CAST(trim(issued_date) AS BIGINT) * 1000)
             ELSE try_strptime(trim(issued_date), '%Y-%m-%d %H:%M:%S') END AS permit_issue_date,
        CASE WHEN regexp_matches(""" + _STD_TEXT.format(x="concat_ws(' ', worktype, permittypedescr, description, comments)") + """,
             'addition|alteration|demolition|foundation|renovation|structural') THEN 1 ELSE 0 END AS major_permit_flag,
        CASE WHEN regexp_matches(""" + _STD_TEXT.format(x="concat_ws(' ', worktype, permittypedescr, description, comments)") + """,
             'certificate|dwelling|occupancy|residential|use change') THEN 1 ELSE 0 END AS occupancy_related_permit_flag,
        1 AS permit_record_count
    FROM permits
)"""

CLEAN_PERMITS = "WITH " + _CLEAN_PERMITS + "\nSELECT * FROM clean_permits\n"

# Per address-ZIP key: counts, flags, 730-day count (no upper bound), last date, floored days to the as-of date.
PERMIT_ROLLUP = "WITH " + _CLEAN_PERMITS + """,
keyed AS (SELECT * FROM clean_permits WHERE address_zip_key IS NOT NULL AND address_zip_key <> ''),
latest AS (SELECT max(permit_issue_date) AS as_of FROM keyed)
SELECT address_zip_key,
       count(*) AS permit_count,
       CAST(sum(major_permit_flag) AS BIGINT) AS major_permit_count,
       CASE WHEN sum(major_permit_flag) > 0 THEN 1 ELSE 0 END AS major_permit_flag,
       CAST(sum(occupancy_related_permit_flag) AS BIGINT) AS occupancy_related_permit_count,
       CASE WHEN sum(occupancy_related_permit_flag) > 0 THEN 1 ELSE 0 END AS occupancy_related_permit_flag,
       count(*) FILTER (WHERE permit_issue_date >= as_of - INTERVAL 730 DAY) AS permits_730d,
       max(permit_issue_date) AS last_permit_date,
       min(CASE WHEN permit_issue_date <= as_of
                THEN CAST(floor((epoch_us(as_of) - epoch_us(permit_issue_date)) / 86400000000.0) AS BIGINT) END)
           AS min_days_since_permit
FROM keyed, latest
GROUP BY address_zip_key
"""

# Dated keyed rows split at the latest date minus 365 days: history features and a next-period label.
TRAINING_FRAME = f"""
WITH {_KEYED},
dated AS (SELECT property_key, status, {_SEVERITY} AS severity, violdttm FROM keyed WHERE violdttm IS NOT NULL),
cut AS (SELECT max(violdttm) - INTERVAL 365 DAY AS cutoff_date FROM dated),
hist AS (
    SELECT property_key,
        count(*) AS total_violations,
        count(*) FILTER (WHERE status IN ('open', 'pending', 'active')) AS open_violations,
        count(*) FILTER (WHERE severity = 'high risk (proxy)') AS history_high_risk_violations,
        count(*) FILTER (WHERE severity = 'medium risk (proxy)') AS history_medium_risk_violations,
        count(*) FILTER (WHERE severity = 'low risk (proxy)') AS history_low_risk_violations
    FROM dated, cut WHERE violdttm <= cutoff_date GROUP BY property_key
),
fut AS (
    SELECT property_key, count(*) AS n, count(*) FILTER (WHERE severity = 'high risk (proxy)') AS hi
    FROM dated, cut WHERE violdttm > cutoff_date GROUP BY property_key
)
SELECT h.property_key, h.total_violations, h.open_violations, h.history_high_risk_violations,
    h.history_medium_risk_violations, h.history_low_risk_violations,
    h.open_violations / h.total_violations AS history_open_share,
    h.history_high_risk_violations / h.total_violations AS history_high_risk_share,
    coalesce(f.n, 0) AS future_violation_count,
    coalesce(f.hi, 0) AS future_high_risk_violation_count,
    CASE WHEN coalesce(f.hi, 0) > 0 THEN 1 ELSE 0 END AS label,
    c.cutoff_date
FROM hist h LEFT JOIN fut f USING (property_key), cut c
"""

# Clean violations per month for the five districts with most dated rows, zero-filled over their months.
DISTRICT_TRENDS = f"""
WITH {_CLEAN},
d AS (SELECT CAST(date_trunc('month', violdttm) AS TIMESTAMP) AS month, district FROM clean
      WHERE violdttm IS NOT NULL AND district IS NOT NULL),
top AS (SELECT district FROM d GROUP BY district ORDER BY count(*) DESC, district ASC LIMIT 5),
kept AS (SELECT month, district, count(*) AS n FROM d WHERE district IN (SELECT district FROM top) GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM kept)
SELECT m.month, t.district, coalesce(k.n, 0) AS violation_count
FROM months m, top t LEFT JOIN kept k ON k.month = m.month AND k.district = t.district
"""

# Monthly counts (yearly under 12 months) with a trailing mean over up to 12 listed periods, at least 3.
ROLLING_TREND = f"""
WITH {_CLEAN},
d AS (SELECT violdttm FROM clean WHERE violdttm IS NOT NULL),
nm AS (SELECT count(DISTINCT date_trunc('month', violdttm)) AS n FROM d),
series AS (
    SELECT CAST(CASE WHEN (SELECT n FROM nm) >= 12 THEN date_trunc('month', violdttm)
                     ELSE date_trunc('year', violdttm) END AS TIMESTAMP) AS period,
           count(*) AS violation_count
    FROM d GROUP BY 1
)
SELECT period, violation_count,
       CASE WHEN count(*) OVER w >= 3 THEN avg(violation_count) OVER w END AS rolling_mean
FROM series
WINDOW w AS (ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

# Per standardised violation ZIP of the property features: totals, counted once per property.
_ZIP_TOTALS = f"""
feats AS ({PROPERTY_FEATURES}),
zip_totals AS (
    SELECT violation_zip AS zip, sum(total_violations) AS total_violations, sum(open_violations) AS open_violations,
           count(*) AS property_count
    FROM feats WHERE violation_zip IS NOT NULL AND violation_zip <> '' GROUP BY violation_zip
),
students AS (
    SELECT """ + _STD_ZIP.format(x="zip") + """ AS zip, neighborhood, undergraduates, graduates, all_students, report_year
    FROM student_housing
)"""

STUDENT_ZIP_RATES = "WITH " + _ZIP_TOTALS + """,
metric AS (SELECT zip, sum(all_students) AS m FROM students GROUP BY zip)
SELECT z.zip, z.total_violations, z.open_violations, z.property_count, coalesce(s.m, 0) AS student_metric,
       z.total_violations / nullif(z.property_count, 0) AS violations_per_property,
       coalesce(s.m, 0) / nullif(z.property_count, 0) AS students_per_property,
       z.open_violations / nullif(z.total_violations, 0) AS open_violation_share,
       1000 * z.total_violations / nullif(coalesce(s.m, 0), 0) AS violations_per_1000_students,
       coalesce(s.m, 0) > 0 AS matched
FROM zip_totals z LEFT JOIN metric s USING (zip)
"""

STUDENT_ZIP_CONTEXT = "WITH " + _ZIP_TOTALS + """
SELECT z.zip, z.total_violations, z.open_violations, z.property_count,
       s.neighborhood, s.undergraduates, s.graduates, s.all_students, s.report_year
FROM zip_totals z LEFT JOIN students s ON s.zip = z.zip
"""

LINK_CENSUS = f"""
WITH feats AS ({PROPERTY_FEATURES}), census AS ({CENSUS_INDICATORS})
SELECT f.property_key, c.acs_zip, c.median_household_income AS acs_median_household_income,
       c.renter_share AS acs_renter_share, c.vacancy_rate AS acs_vacancy_rate, c.young_adult_share AS acs_young_adult_share
FROM feats f LEFT JOIN census c ON f.violation_zip = c.acs_zip
"""

ZIP_CONTEXT_SUMMARY = "WITH " + _ZIP_TOTALS + """,
census AS (""" + CENSUS_INDICATORS + """),
metric AS (SELECT zip, sum(all_students) AS m FROM students GROUP BY zip)
SELECT z.zip, z.total_violations, z.open_violations, z.property_count,
       c.median_household_income, c.renter_share, c.vacancy_rate, coalesce(s.m, 0) AS student_metric
FROM zip_totals z LEFT JOIN census c ON c.acs_zip = z.zip LEFT JOIN metric s ON s.zip = z.zip
"""

# Whitespace (tabs and newlines too) trimmed from both ends.
_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
# Identifier text: whole numbers without '.0', else lower-case alphanumerics; NULL gives ''.
_STD_ID = (
    "CASE WHEN {x} IS NULL THEN '' "
    "WHEN regexp_matches(" + _STRIP + ", '^[0-9]+\\.0+$') THEN regexp_extract(" + _STRIP + ", '^([0-9]+)\\.0+$', 1) "
    "ELSE regexp_replace(lower(" + _STRIP + "), '[^a-z0-9]', '', 'g') END"
)
# Owner name: standardised text without a trailing run of legal-entity words.
_STD_OWNER = (
    "trim(regexp_replace(" + _STD_TEXT + ", "
    "'(?:^| )(?:(?:llc|inc|corp|corporation|co|company|lp|l p|llp|trust|trs)(?: |$))+$', ''))"
)

CLEAN_PARCELS = """
SELECT """ + _STD_ID.format(x="MAP_PAR_ID") + """ AS map_par_id, """ + _STD_ID.format(x="LOC_ID") + """ AS loc_id,
       POLY_TYPE AS poly_type, SOURCE AS source, PLAN_ID AS plan_id, SHAPE_AREA AS shape_area
FROM parcels
"""

_CLEAN_RENTAL = """
rental AS (
    SELECT *, coalesce(nullif(""" + _STRIP.format(x="address") + """, ''),
                       nullif(""" + _STRIP.format(x="split_part(full_address, ',', 1)") + """, '')) AS _addr
    FROM rental_history
),
clean_rental AS (
    SELECT sam_id, """ + _STD_ID.format(x="parcel") + """ AS map_par_id,
           concat_ws('|', nullif(""" + _STD_ADDRESS.format(x="_addr") + """, ''), nullif(""" + _STD_ZIP.format(x="zip_code") + """, ''))
               AS address_zip_key,
           """ + _STD_ADDRESS.format(x="_addr") + """ AS address_only_key,
           """ + _STD_OWNER.format(x="owner") + """ AS owner_clean,
           date AS violation_date, type AS violation_type, description AS violation_description
    FROM rental
)"""

CLEAN_RENTAL_HISTORY = "WITH " + _CLEAN_RENTAL + "\nSELECT * FROM clean_rental\n"

RENTAL_HISTORY_ROLLUP = "WITH " + _CLEAN_RENTAL + """
SELECT address_zip_key, count(*) AS rentsmart_record_count, 1 AS rentsmart_history_flag,
       max(CASE WHEN violation_date IS NOT NULL OR violation_type IS NOT NULL OR violation_description IS NOT NULL
                THEN 1 ELSE 0 END) AS rentsmart_complaint_indicator
FROM clean_rental WHERE address_zip_key IS NOT NULL AND address_zip_key <> ''
GROUP BY address_zip_key
"""

# The address master is stored in SAM_ADDRESS_ID order, so that is its row order.
_ADDRESS_ROWS = """
a AS (
    SELECT *, coalesce(
        CASE WHEN """ + _STRIP.format(x="FULL_ADDRESS") + """ = '' THEN NULL ELSE FULL_ADDRESS END,
        nullif(regexp_replace(concat_ws(' ',
            nullif(regexp_replace(""" + _STRIP.format(x="STREET_NUMBER") + """, '^([0-9]+)\\.0$', '\\1'), ''),
            nullif(""" + _STRIP.format(x="STREET_BODY") + """, ''),
            nullif(""" + _STRIP.format(x="STREET_FULL_SUFFIX") + """, '')), '\\s+', ' ', 'g'), '')) AS sam_address
    FROM addresses
),
sam_rows AS (
    SELECT SAM_ADDRESS_ID AS sam_address_id, sam_address,
        """ + _STD_ZIP.format(x="ZIP_CODE") + """ AS sam_zip,
        concat_ws('|', nullif(""" + _STD_ADDRESS.format(x="sam_address") + """, ''), nullif(""" + _STD_ZIP.format(x="ZIP_CODE") + """, ''))
            AS sam_address_zip_key,
        """ + _STD_ADDRESS.format(x="sam_address") + """ AS sam_address_only_key,
        """ + _STD_ID.format(x="PARCEL") + """ AS map_par_id, """ + _STD_ID.format(x="LOC_ID") + """ AS loc_id,
        """ + _STD_TEXT.format(x="MAILING_NEIGHBORHOOD") + """ AS neighborhood,
        """ + _STD_TEXT.format(x="WARD") + """ AS ward,
        """ + _STD_TEXT.format(x="PLANNING_DISTRICT") + """ AS planning_district,
        LATITUDE AS latitude, LONGITUDE AS longitude, SAM_ADDRESS_ID AS landed_order,
        row_number() OVER (PARTITION BY concat_ws('|', nullif(""" + _STD_ADDRESS.format(x="sam_address") + """, ''),
                                                  nullif(""" + _STD_ZIP.format(x="ZIP_CODE") + """, ''))
                           ORDER BY SAM_ADDRESS_ID) AS rn
    FROM a
)"""

CLEAN_ADDRESSES = "WITH " + _ADDRESS_ROWS + """
SELECT * EXCLUDE (rn, landed_order) FROM sam_rows WHERE sam_address_zip_key <> '' AND rn = 1
"""

# Cascade: per pair the first address-master row (row order) with the key; per column the first non-NULL.
LINK_ADDRESSES = "WITH " + _ADDRESS_ROWS + """,
feats AS (""" + PROPERTY_FEATURES + """),
props AS (
    SELECT property_key, CASE WHEN property_key_source = 'address_zip' THEN property_key END AS address_zip_key,
           nullif(coalesce(violation_st, ''), '') AS address_only_key
    FROM feats
),
right_rows AS (SELECT * FROM sam_rows WHERE sam_address_zip_key <> ''),
by_zip_key AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sam_address_zip_key ORDER BY landed_order) AS r
                   FROM right_rows) WHERE r = 1
),
by_address AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sam_address_only_key ORDER BY landed_order) AS r
                   FROM right_rows WHERE sam_address_only_key <> '') WHERE r = 1
)
SELECT p.property_key,
       coalesce(z.map_par_id, o.map_par_id) AS sam_map_par_id,
       coalesce(z.loc_id, o.loc_id) AS sam_loc_id,
       coalesce(z.neighborhood, o.neighborhood) AS sam_neighborhood,
       coalesce(z.ward, o.ward) AS sam_ward,
       coalesce(z.latitude, o.latitude) AS sam_latitude,
       coalesce(z.longitude, o.longitude) AS sam_longitude
FROM props p
LEFT JOIN by_zip_key z ON z.sam_address_zip_key = p.address_zip_key
LEFT JOIN by_address o ON o.sam_address_only_key = p.address_only_key
"""

CLEAN_STUDENT_HOUSING = """
SELECT """ + _STD_ZIP.format(x="zip") + """ AS zip, """ + _STD_TEXT.format(x="neighborhood") + """ AS neighborhood,
       undergraduates, graduates, all_students,
       CASE WHEN length(regexp_replace(CAST(report_year AS VARCHAR), '[^0-9]', '', 'g')) >= 4
            THEN CAST(substr(regexp_replace(CAST(report_year AS VARCHAR), '[^0-9]', '', 'g'), 1, 4) AS INTEGER) END
           AS report_year,
       'summary_level' AS grain
FROM student_housing
"""

# Request time text: 'yyyy-MM-dd HH:mm:ss', or with a '.000+00' (UTC) offset as the new schema lands it.
_REQUEST_TIME = "try_strptime(regexp_replace(" + _STRIP + ", '(\\.[0-9]+)?(\\+00(:?00)?|Z)$', ''), '%Y-%m-%d %H:%M:%S')"
_BLANK_NULL = "CASE WHEN " + _STRIP + " = '' THEN NULL ELSE {x} END"

# Both request schemas unified row by row. Repeated ids in the landed table are exact copies
# (re-landed snapshots), so keeping the first row per id is the same as keeping distinct rows.
_CLEAN_REQUESTS = """
requests AS (SELECT DISTINCT * FROM service_requests),
unified AS (
    SELECT case_enquiry_id, case_id,
        coalesce(""" + _BLANK_NULL.format(x="location_street_name") + """,
                 """ + _BLANK_NULL.format(x="split_part(full_address, ',', 1)") + """,
                 """ + _BLANK_NULL.format(x="split_part(location, ',', 1)") + """) AS service_request_address,
        coalesce(nullif(""" + _STD_ZIP.format(x="location_zipcode") + """, ''), nullif(""" + _STD_ZIP.format(x="zip_code") + """, ''), '')
            AS service_request_zip,
        coalesce(""" + _REQUEST_TIME.format(x="open_dt") + """, """ + _REQUEST_TIME.format(x="open_date") + """)
            AS service_request_open_date,
        coalesce(""" + _REQUEST_TIME.format(x="closed_dt") + """, """ + _REQUEST_TIME.format(x="close_date") + """)
            AS service_request_closed_date,
        CASE WHEN regexp_matches(""" + _STD_TEXT.format(x="concat_ws(' ', case_title, reason, type, service_name)") + """,
             'abandoned|building|graffiti|heat|housing|inspection|maintenance|occupancy|rodent|sanitation|short term rental|trash|unsafe')
             THEN 1 ELSE 0 END AS housing_related_request_flag,
        1 AS service_request_record_count
    FROM requests
),
clean_requests AS (
    SELECT * EXCLUDE (service_request_record_count),
        CASE WHEN """ + _STD_ADDRESS.format(x="service_request_address") + """ <> ''
             THEN concat_ws('|', """ + _STD_ADDRESS.format(x="service_request_address") + """, nullif(service_request_zip, ''))
             END AS address_zip_key,
        service_request_record_count
    FROM unified
)"""

CLEAN_SERVICE_REQUESTS = "WITH " + _CLEAN_REQUESTS + "\nSELECT * FROM clean_requests\n"

# Per address-ZIP key: counts, housing flag, 365-day count (no upper bound), last date, floored days to the as-of date.
SERVICE_REQUEST_ROLLUP = "WITH " + _CLEAN_REQUESTS + """,
keyed AS (SELECT * FROM clean_requests WHERE address_zip_key IS NOT NULL AND address_zip_key <> ''),
latest AS (SELECT max(service_request_open_date) AS as_of FROM keyed)
SELECT address_zip_key,
       count(*) AS service_request_count,
       CAST(sum(housing_related_request_flag) AS BIGINT) AS housing_related_service_request_count,
       CASE WHEN sum(housing_related_request_flag) > 0 THEN 1 ELSE 0 END AS housing_related_service_request_flag,
       count(*) FILTER (WHERE service_request_open_date >= as_of - INTERVAL 365 DAY) AS service_requests_365d,
       max(service_request_open_date) AS last_service_request_date,
       min(CASE WHEN service_request_open_date <= as_of
                THEN CAST(floor((epoch_us(as_of) - epoch_us(service_request_open_date)) / 86400000000.0) AS BIGINT) END)
           AS min_days_since_service_request
FROM keyed, latest
GROUP BY address_zip_key
"""

# Every raw violation row: assembled address (parts skipped when NULL or blank), standardised forms and key.
STANDARDIZE_VIOLATION_ADDRESSES = """
WITH v AS (
    SELECT case_no, violation_zip,
        nullif(regexp_replace(concat_ws(' ',
            nullif(regexp_replace(""" + _STRIP.format(x="violation_stno") + """, '^([0-9]+)\\.0$', '\\1'), ''),
            nullif(""" + _STRIP.format(x="violation_street") + """, ''),
            nullif(""" + _STRIP.format(x="violation_suffix") + """, '')), '\\s+', ' ', 'g'), '') AS raw0
    FROM violations
)
SELECT case_no, coalesce(raw0, '') AS raw_address,
       """ + _STD_ADDRESS.format(x="raw0") + """ AS address_std,
       """ + _STD_ZIP.format(x="violation_zip") + """ AS zip_std,
       CASE WHEN """ + _STD_ADDRESS.format(x="raw0") + """ <> ''
            THEN concat_ws('|', """ + _STD_ADDRESS.format(x="raw0") + """, nullif(""" + _STD_ZIP.format(x="violation_zip") + """, ''))
            END AS address_zip_key
FROM v
"""

# Issue dates: all-digit text is epoch milliseconds, else two text layouts; years outside 1900-2100 are NULL.
PERMIT_ISSUE_DATES = """
WITH p AS (
    SELECT objectid, issued_date, """ + _STRIP.format(x="issued_date") + """ AS t FROM permits
),
parsed AS (
    SELECT objectid, issued_date,
        CASE WHEN regexp_matches(t, '^[0-9]+$') AND length(t) <= 15 THEN make_timestamp(CAST(t AS BIGINT) * 1000)
             ELSE coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%d')) END AS ts
    FROM p
)
SELECT objectid, issued_date, CASE WHEN year(ts) BETWEEN 1900 AND 2100 THEN ts END AS permit_issue_date FROM parsed
"""

# violdttm is the first candidate date column and holds parseable values, so it is the event time.
RESOLVE_EVENT_TIME = """
SELECT case_no, violdttm AS event_time, CAST(year(violdttm) AS INTEGER) AS year,
       CAST(month(violdttm) AS INTEGER) AS month, CAST(quarter(violdttm) AS INTEGER) AS quarter
FROM violations
"""

# Per clean case, from its first landed row: standardised assembled address, ZIP and status date.
SUPPLEMENT_VIOLATIONS = f"""
WITH {_KEYED}
SELECT case_no, violation_st, violation_zip_std AS violation_zip, status_dttm FROM keyed
"""

# The tax roll, one row per record: ids, assembled property address, both keys, cleaned owner.
CLEAN_ASSESSMENTS = """
WITH a AS (
    SELECT *,
        nullif(regexp_replace(concat_ws(' ',
            nullif(regexp_replace(""" + _STRIP.format(x="ST_NUM") + """, '^([0-9]+)\\.0$', '\\1'), ''),
            nullif(""" + _STRIP.format(x="ST_NAME") + """, '')), '\\s+', ' ', 'g'), '') AS property_address
    FROM assessments
)
SELECT """ + _STD_ID.format(x="PID") + """ AS pid, """ + _STD_ID.format(x="GIS_ID") + """ AS gis_id,
       """ + _STD_ID.format(x="MAP_PAR_ID") + """ AS map_par_id, """ + _STD_ID.format(x="LOC_ID") + """ AS loc_id,
       property_address,
       concat_ws('|', nullif(""" + _STD_ADDRESS.format(x="property_address") + """, ''), nullif(""" + _STD_ZIP.format(x="ZIP_CODE") + """, ''))
           AS address_zip_key,
       """ + _STD_ADDRESS.format(x="property_address") + """ AS address_only_key,
       """ + _STD_OWNER.format(x="OWNER") + """ AS owner_clean,
       CASE WHEN """ + _STD_OWNER.format(x="OWNER") + """ <> '' THEN 1 ELSE 0 END AS owner_available_flag,
       ST_NUM AS st_num, ST_NAME AS st_name, ZIP_CODE AS zip_code, OWNER AS owner, OWN_OCC AS own_occ,
       LAND_SF AS land_sf, GROSS_AREA AS gross_area, YR_REMODEL AS yr_remodel, OVERALL_COND AS overall_cond,
       LU_DESC AS lu_desc, BLDG_TYPE AS bldg_type, TOTAL_VALUE AS total_value, YR_BUILT AS yr_built
FROM a
"""

# Pearson r over complete pairs; NULL with fewer than two pairs or a constant side.
_PEARSON = """CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
          AND stddev_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND stddev_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0
     THEN covar_pop({x}, {y}) / (stddev_pop({x}) FILTER (WHERE {y} IS NOT NULL) * stddev_pop({y}) FILTER (WHERE {x} IS NOT NULL))
     END"""

# Over ZIPs with students: count, three correlations and the median per 1,000 students, 4 decimals half-even.
STUDENT_CORRELATIONS = "WITH rates AS (" + STUDENT_ZIP_RATES + """),
m AS (SELECT * FROM rates WHERE matched)
SELECT count(*) AS zip_count,
       round_even((""" + _PEARSON.format(x="student_metric", y="total_violations") + """) * 10000, 0) / 10000 AS r_students_total,
       round_even((""" + _PEARSON.format(x="student_metric", y="violations_per_property") + """) * 10000, 0) / 10000 AS r_students_rate,
       round_even((""" + _PEARSON.format(x="students_per_property", y="violations_per_property") + """) * 10000, 0) / 10000 AS r_x_y,
       round_even(median(violations_per_1000_students) * 10000, 0) / 10000 AS median_per_1000
FROM m
"""

# Least-squares line of violations per property on students per property over matched ZIPs.
LINEAR_TREND_FIT = "WITH rates AS (" + STUDENT_ZIP_RATES + """),
pairs AS (SELECT students_per_property AS x, violations_per_property AS y FROM rates
          WHERE matched AND students_per_property IS NOT NULL AND violations_per_property IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM pairs
"""

# Six matched ZIPs furthest from the mean in both per-property rates (population deviations, 1 if zero).
OUTLIER_SCORES = "WITH rates AS (" + STUDENT_ZIP_RATES + """),
pairs AS (SELECT zip, students_per_property AS x, violations_per_property AS y FROM rates
          WHERE matched AND students_per_property IS NOT NULL AND violations_per_property IS NOT NULL),
stats AS (SELECT avg(x) AS mx, coalesce(nullif(stddev_pop(x), 0), 1) AS sx,
                 avg(y) AS my, coalesce(nullif(stddev_pop(y), 0), 1) AS sy FROM pairs)
SELECT zip, abs(x - mx) / sx + abs(y - my) / sy AS score
FROM pairs, stats ORDER BY score DESC, zip ASC LIMIT 6
"""

# Fifteen ZIPs with most violations per property among ZIPs with students (all ZIPs if none has any).
TOP_ZIP_INTENSITY = "WITH rates AS (" + STUDENT_ZIP_RATES + """),
any_matched AS (SELECT bool_or(matched) AS a FROM rates)
SELECT zip, violations_per_property, total_violations, student_metric
FROM rates, any_matched WHERE matched OR NOT coalesce(a, false)
ORDER BY violations_per_property DESC NULLS LAST, zip ASC LIMIT 15
"""

# Properties found in the rental registry by address-ZIP key, and with a complaint indicator.
RENTAL_COVERAGE = "WITH roll AS (" + RENTAL_HISTORY_ROLLUP + "), feats AS (" + PROPERTY_FEATURES + """),
props AS (
    SELECT property_key, CASE WHEN property_key_source = 'address_zip' THEN property_key END AS address_zip_key FROM feats
),
joined AS (
    SELECT p.property_key, r.rentsmart_record_count, r.rentsmart_complaint_indicator
    FROM props p LEFT JOIN roll r ON r.address_zip_key = p.address_zip_key
),
counts AS (
    SELECT count(*) FILTER (WHERE rentsmart_record_count IS NOT NULL) AS matched, count(*) AS total,
           count(*) FILTER (WHERE rentsmart_complaint_indicator = 1) AS complaints
    FROM joined
)
SELECT matched AS matched_properties, total AS total_properties,
       round_even(100.0 * matched / total * 10, 0) / 10 AS match_pct,
       round_even(100.0 * complaints / total * 10, 0) / 10 AS complaint_pct
FROM counts WHERE matched > 0
"""

# Outer rings of each polygon (holes dropped), numbered per row, labelled at the first ring's box centre.
BOUNDARY_RINGS = """
WITH shapes AS (
    SELECT ZIP5, geometry_type,
        CASE WHEN geometry_type = 'Polygon' THEN [CAST(coordinates AS DOUBLE[][][])[1]]
             WHEN geometry_type = 'MultiPolygon' THEN list_transform(CAST(coordinates AS DOUBLE[][][][]), lambda p: p[1])
             END AS rings
    FROM zip_boundaries WHERE geometry_type IN ('Polygon', 'MultiPolygon')
),
labelled AS (
    SELECT *,
        (list_min(list_transform(rings[1], lambda q: q[1])) + list_max(list_transform(rings[1], lambda q: q[1]))) / 2 AS label_x,
        (list_min(list_transform(rings[1], lambda q: q[2])) + list_max(list_transform(rings[1], lambda q: q[2]))) / 2 AS label_y
    FROM shapes
)
SELECT nullif(""" + _STD_ZIP.format(x="ZIP5") + """, '') AS zip, CAST(generate_subscripts(rings, 1) - 1 AS INTEGER) AS ring_index,
       unnest(rings) AS ring, label_x, label_y
FROM labelled
"""

# Violations per ZIP on each boundary ring, min-max scaled over matched rings (range 1 when flat).
ZIP_MAP_VALUES = "WITH rings AS (" + BOUNDARY_RINGS + "), feats AS (" + PROPERTY_FEATURES + """),
per_zip AS (
    SELECT violation_zip AS zip, sum(total_violations) AS value FROM feats
    WHERE violation_zip IS NOT NULL AND violation_zip <> '' GROUP BY violation_zip
),
joined AS (SELECT r.zip, r.ring_index, z.value FROM rings r LEFT JOIN per_zip z ON z.zip = r.zip),
bounds AS (SELECT min(value) AS lo, max(value) AS hi FROM joined)
SELECT zip, ring_index, value,
       CASE WHEN value IS NOT NULL THEN (value - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END END AS scaled
FROM joined, bounds
"""

# Request rollups matched by address-ZIP key, measured at the latest violation date.
LINK_SERVICE_REQUESTS = "WITH " + _CLEAN_REQUESTS + ", feats AS (" + PROPERTY_FEATURES + """),
latest AS (SELECT max(reference_date) AS as_of FROM feats),
keyed AS (SELECT * FROM clean_requests WHERE address_zip_key IS NOT NULL AND address_zip_key <> ''),
roll AS (
    SELECT address_zip_key,
           count(*) AS service_request_count,
           CAST(sum(housing_related_request_flag) AS BIGINT) AS housing_related_service_request_count,
           count(*) FILTER (WHERE service_request_open_date >= as_of - INTERVAL 365 DAY) AS service_requests_365d,
           max(service_request_open_date) AS last_service_request_date,
           min(CASE WHEN service_request_open_date <= as_of
                    THEN CAST(floor((epoch_us(as_of) - epoch_us(service_request_open_date)) / 86400000000.0) AS BIGINT) END)
               AS min_days_since_service_request
    FROM keyed, latest GROUP BY address_zip_key
)
SELECT f.property_key, r.service_request_count, r.housing_related_service_request_count, r.service_requests_365d,
       r.last_service_request_date, r.min_days_since_service_request
FROM feats f
LEFT JOIN roll r ON r.address_zip_key = CASE WHEN f.property_key_source = 'address_zip' THEN f.property_key END
"""

MISSINGNESS_COLUMNS = (
    "case_no", "status", "status_dttm", "code", "description", "violation_stno", "violation_street",
    "violation_suffix", "violation_city", "violation_zip", "violator_name", "violdttm", "ward", "district",
    "latitude", "longitude", "ingested_at",
)
MISSINGNESS_PROFILE = (
    "WITH p AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, 100.0::DOUBLE * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct FROM violations"
        for c in MISSINGNESS_COLUMNS
    )
    + ") SELECT column_name, null_pct, CAST(row_number() OVER (ORDER BY null_pct DESC, column_name ASC) AS INTEGER) AS rank FROM p"
)

BY_JOB: dict[str, str] = {
    "clean_violations": CLEAN_VIOLATIONS,
    "clean_permits": CLEAN_PERMITS,
    "permit_rollup": PERMIT_ROLLUP,
    "training_frame": TRAINING_FRAME,
    "district_trends": DISTRICT_TRENDS,
    "rolling_trend": ROLLING_TREND,
    "student_zip_rates": STUDENT_ZIP_RATES,
    "student_zip_context": STUDENT_ZIP_CONTEXT,
    "link_census": LINK_CENSUS,
    "zip_context_summary": ZIP_CONTEXT_SUMMARY,
    "clean_parcels": CLEAN_PARCELS,
    "clean_rental_history": CLEAN_RENTAL_HISTORY,
    "rental_history_rollup": RENTAL_HISTORY_ROLLUP,
    "clean_addresses": CLEAN_ADDRESSES,
    "link_addresses": LINK_ADDRESSES,
    "clean_student_housing": CLEAN_STUDENT_HOUSING,
    "clean_service_requests": CLEAN_SERVICE_REQUESTS,
    "clean_assessments": CLEAN_ASSESSMENTS,
    "standardize_violation_addresses": STANDARDIZE_VIOLATION_ADDRESSES,
    "permit_issue_dates": PERMIT_ISSUE_DATES,
    "resolve_event_time": RESOLVE_EVENT_TIME,
    "supplement_violations": SUPPLEMENT_VIOLATIONS,
    "student_correlations": STUDENT_CORRELATIONS,
    "linear_trend_fit": LINEAR_TREND_FIT,
    "outlier_scores": OUTLIER_SCORES,
    "top_zip_intensity": TOP_ZIP_INTENSITY,
    "rental_coverage": RENTAL_COVERAGE,
    "boundary_rings": BOUNDARY_RINGS,
    "zip_map_values": ZIP_MAP_VALUES,
    "link_service_requests": LINK_SERVICE_REQUESTS,
    "service_request_rollup": SERVICE_REQUEST_ROLLUP,
    "status_distribution": STATUS_DISTRIBUTION,
    "yearly_violation_counts": YEARLY_VIOLATION_COUNTS,
    "monthly_violation_counts": MONTHLY_VIOLATION_COUNTS,
    "top_violation_types": TOP_VIOLATION_TYPES,
    "top_named_violation_types": TOP_NAMED_VIOLATION_TYPES,
    "classify_violation_severity": CLASSIFY_VIOLATION_SEVERITY,
    "severity_distribution": SEVERITY_DISTRIBUTION,
    "assign_property_keys": ASSIGN_PROPERTY_KEYS,
    "top_property_keys": TOP_PROPERTY_KEYS,
    "key_diagnostics": KEY_DIAGNOSTICS,
    "dominant_violation_type": DOMINANT_VIOLATION_TYPE,
    "severity_pivot": SEVERITY_PIVOT,
    "property_features": PROPERTY_FEATURES,
    "census_indicators": CENSUS_INDICATORS,
    "standardize_owner_names": STANDARDIZE_OWNER_NAMES,
    "select_request_batches": SELECT_REQUEST_BATCHES,
    "distinct_rental_history": DISTINCT_RENTAL_HISTORY,
    "reconcile_permit_snapshot": RECONCILE_PERMIT_SNAPSHOT,
    "missingness_profile": MISSINGNESS_PROFILE,
}

# Statements that state "first row per id" as distinct rows, which holds where repeated ids are
# exact copies of one another, as in the landed request table.
ASSUMES_EXACT_COPIES = frozenset({"clean_service_requests", "service_request_rollup", "link_service_requests"})


def in_file_order(sql: str) -> str:
    """A statement with "first row" taken in file row order (views must expose ``file_row_number``).

    The statements above state row order through columns the landed tables
    happen to be sorted by (``ingested_at``, ``SAM_ADDRESS_ID``); this swaps
    in the file row number, which is row order for any file.
    """
    for landed in ("ORDER BY ingested_at", "ORDER BY SAM_ADDRESS_ID"):
        sql = sql.replace(landed, "ORDER BY file_row_number")
    return sql.replace("SAM_ADDRESS_ID AS landed_order", "file_row_number AS landed_order")


# Identifier join key: blank is NULL; all-digit ids compare without leading zeros.
_ID_KEY = (
    "CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
    "WHEN regexp_matches({x}, '^[0-9]+$') THEN coalesce(nullif(ltrim({x}, '0'), ''), '0') ELSE {x} END"
)

# Tax-roll cascade: pairs in order, first tax-roll row (file order) per key, first non-NULL per column.
LINK_ASSESSMENTS = "WITH " + _ADDRESS_ROWS + """,
feats AS (""" + PROPERTY_FEATURES + """),
props AS (
    SELECT property_key, CASE WHEN property_key_source = 'address_zip' THEN property_key END AS address_zip_key,
           nullif(coalesce(violation_st, ''), '') AS address_only_key
    FROM feats
),
sam_right AS (SELECT * FROM sam_rows WHERE sam_address_zip_key <> ''),
sam_by_zip_key AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sam_address_zip_key ORDER BY landed_order) AS r
                   FROM sam_right) WHERE r = 1
),
sam_by_address AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sam_address_only_key ORDER BY landed_order) AS r
                   FROM sam_right WHERE sam_address_only_key <> '') WHERE r = 1
),
linked AS (
    SELECT p.*, coalesce(z.map_par_id, o.map_par_id) AS sam_map_par_id, coalesce(z.loc_id, o.loc_id) AS sam_loc_id
    FROM props p
    LEFT JOIN sam_by_zip_key z ON z.sam_address_zip_key = p.address_zip_key
    LEFT JOIN sam_by_address o ON o.sam_address_only_key = p.address_only_key
),
roll AS (""" + CLEAN_ASSESSMENTS.replace("AS yr_built\nFROM a", "AS yr_built, file_row_number AS landed_order\nFROM a") + """),
firsts AS (
    SELECT pair, jk, map_par_id, pid, lu_desc, owner_clean, total_value FROM (
        SELECT *, row_number() OVER (PARTITION BY pair, jk ORDER BY landed_order) AS r FROM (
            SELECT 1 AS pair, """ + _ID_KEY.format(x="map_par_id") + """ AS jk, * FROM roll
            UNION ALL SELECT 2, """ + _ID_KEY.format(x="loc_id") + """, * FROM roll
            UNION ALL SELECT 3, nullif(address_zip_key, ''), * FROM roll
            UNION ALL SELECT 4, nullif(address_only_key, ''), * FROM roll
        ) WHERE jk IS NOT NULL
    ) WHERE r = 1
)
SELECT l.property_key,
       coalesce(f1.map_par_id, f2.map_par_id, f3.map_par_id, f4.map_par_id) AS assessment_map_par_id,
       coalesce(f1.pid, f2.pid, f3.pid, f4.pid) AS assessment_pid,
       coalesce(f1.lu_desc, f2.lu_desc, f3.lu_desc, f4.lu_desc) AS assessment_lu_desc,
       coalesce(f1.owner_clean, f2.owner_clean, f3.owner_clean, f4.owner_clean) AS assessment_owner_clean,
       coalesce(f1.total_value, f2.total_value, f3.total_value, f4.total_value) AS assessment_total_value
FROM linked l
LEFT JOIN firsts f1 ON f1.pair = 1 AND f1.jk = """ + _ID_KEY.format(x="l.sam_map_par_id") + """
LEFT JOIN firsts f2 ON f2.pair = 2 AND f2.jk = """ + _ID_KEY.format(x="l.sam_loc_id") + """
LEFT JOIN firsts f3 ON f3.pair = 3 AND f3.jk = l.address_zip_key
LEFT JOIN firsts f4 ON f4.pair = 4 AND f4.jk = l.address_only_key
"""

# Property features beside their tax-roll owner and land use.
_WITH_ASSESSMENTS = "WITH linked_roll AS (" + LINK_ASSESSMENTS + "), feats_roll AS (" + PROPERTY_FEATURES + """),
joined AS (
    SELECT f.*, l.assessment_owner_clean, l.assessment_lu_desc
    FROM feats_roll f JOIN linked_roll l USING (property_key)
)"""

# Land-use classes of at least 25 properties, the 15 with most violations per property.
CLASS_RATES = _WITH_ASSESSMENTS + """
SELECT assessment_lu_desc AS class, count(*) AS property_count, sum(total_violations) AS total_violations,
       sum(open_violations) AS open_violations, sum(total_violations) / count(*) AS violations_per_property,
       sum(open_violations) / count(*) AS open_violations_per_property
FROM joined WHERE assessment_lu_desc IS NOT NULL
GROUP BY assessment_lu_desc HAVING count(*) >= 25
ORDER BY violations_per_property DESC, class ASC LIMIT 15
"""

# The 20 properties with most violations (at least two), with address, owner and land use.
TOP_REPEAT_PROPERTIES = _WITH_ASSESSMENTS + """
SELECT property_key, total_violations, violation_st, violation_zip, assessment_owner_clean, assessment_lu_desc
FROM joined WHERE total_violations >= 2
ORDER BY total_violations DESC, property_key ASC LIMIT 20
"""

# Cleaned owner names holding at least two properties with violations.
REPEAT_OWNER_PORTFOLIOS = _WITH_ASSESSMENTS + """
SELECT assessment_owner_clean AS owner, count(*) AS property_count, sum(total_violations) AS total_violations,
       sum(open_violations) AS open_violations, sum(total_violations) / count(*) AS violations_per_property
FROM joined WHERE assessment_owner_clean IS NOT NULL AND assessment_owner_clean <> ''
GROUP BY assessment_owner_clean HAVING count(*) >= 2
"""

# Share of properties whose linked tax-roll owner is known, in percent rounded half-even to 1 decimal.
OWNER_COVERAGE = "WITH linked_roll AS (" + LINK_ASSESSMENTS + """),
counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE assessment_owner_clean IS NOT NULL AND assessment_owner_clean <> '') AS rows_with_owner_data
    FROM linked_roll
)
SELECT total_rows, rows_with_owner_data,
       round_even(100.0 * rows_with_owner_data / total_rows * 10, 0) / 10 AS owner_data_available_pct
FROM counts
"""

# Permit rollups through tax-roll parcel id, tax-roll id, address-master parcel id, then address-ZIP key.
LINK_PERMITS = "WITH " + _CLEAN_PERMITS + ", linked_roll AS (" + LINK_ASSESSMENTS + "), linked_sam AS (" + LINK_ADDRESSES + """),
feats_p AS (""" + PROPERTY_FEATURES + """),
latest AS (SELECT max(reference_date) AS as_of FROM feats_p),
keyed_permits AS (
    SELECT 'parcel' AS src, """ + _ID_KEY.format(x="map_par_id") + """ AS jk, * FROM clean_permits
    UNION ALL SELECT 'pid', """ + _ID_KEY.format(x="pid") + """, * FROM clean_permits
    UNION ALL SELECT 'address', nullif(address_zip_key, ''), * FROM clean_permits
),
roll AS (
    SELECT src, jk, count(*) AS permit_count, CAST(sum(major_permit_flag) AS BIGINT) AS major_permit_count,
           CAST(sum(occupancy_related_permit_flag) AS BIGINT) AS occupancy_related_permit_count,
           count(*) FILTER (WHERE permit_issue_date >= as_of - INTERVAL 730 DAY) AS permits_730d,
           max(permit_issue_date) AS last_permit_date,
           min(CASE WHEN permit_issue_date <= as_of
                    THEN CAST(floor((epoch_us(as_of) - epoch_us(permit_issue_date)) / 86400000000.0) AS BIGINT) END)
               AS min_days_since_permit
    FROM keyed_permits, latest WHERE jk IS NOT NULL GROUP BY src, jk
),
props AS (
    SELECT f.property_key, CASE WHEN f.property_key_source = 'address_zip' THEN f.property_key END AS address_zip_key,
           r.assessment_map_par_id, r.assessment_pid, a.sam_map_par_id
    FROM feats_p f JOIN linked_roll r USING (property_key) JOIN linked_sam a USING (property_key)
)
SELECT p.property_key,
       coalesce(r1.permit_count, r2.permit_count, r3.permit_count, r4.permit_count) AS permit_count,
       coalesce(r1.major_permit_count, r2.major_permit_count, r3.major_permit_count, r4.major_permit_count) AS major_permit_count,
       coalesce(r1.occupancy_related_permit_count, r2.occupancy_related_permit_count, r3.occupancy_related_permit_count, r4.occupancy_related_permit_count) AS occupancy_related_permit_count,
       coalesce(r1.permits_730d, r2.permits_730d, r3.permits_730d, r4.permits_730d) AS permits_730d,
       coalesce(r1.last_permit_date, r2.last_permit_date, r3.last_permit_date, r4.last_permit_date) AS last_permit_date,
       coalesce(r1.min_days_since_permit, r2.min_days_since_permit, r3.min_days_since_permit, r4.min_days_since_permit) AS min_days_since_permit
FROM props p
LEFT JOIN roll r1 ON r1.src = 'parcel' AND r1.jk = """ + _ID_KEY.format(x="p.assessment_map_par_id") + """
LEFT JOIN roll r2 ON r2.src = 'pid' AND r2.jk = """ + _ID_KEY.format(x="p.assessment_pid") + """
LEFT JOIN roll r3 ON r3.src = 'parcel' AND r3.jk = """ + _ID_KEY.format(x="p.sam_map_par_id") + """
LEFT JOIN roll r4 ON r4.src = 'address' AND r4.jk = p.address_zip_key
"""

# Statements that need every view to expose ``file_row_number`` (row order no column carries).
# Per district and year, the cases by their latest landing, closures and median days to close.
COMPLIANCE_BY_DISTRICT = """
WITH latest AS (
    SELECT *, lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) AS s,
           (epoch_us(status_dttm) - epoch_us(violdttm)) / 86400000000.0::DOUBLE AS days
    FROM (SELECT *, row_number() OVER (PARTITION BY case_no ORDER BY ingested_at DESC, file_row_number DESC) AS rn FROM violations)
    WHERE rn = 1 AND violdttm IS NOT NULL
)
SELECT CASE WHEN trim(district) <> '' THEN district ELSE 'unknown' END AS district, year(violdttm)::INTEGER AS year,
       count(*) AS cases, count(*) FILTER (WHERE s IN ('open', 'pending', 'active')) AS open_cases,
       count(*) FILTER (WHERE s IN ('closed', 'resolved')) AS closed_cases,
       100.0::DOUBLE * count(*) FILTER (WHERE s IN ('closed', 'resolved')) / count(*) AS closed_pct,
       median(days) FILTER (WHERE s IN ('closed', 'resolved') AND days >= 0) AS median_days_to_close
FROM latest GROUP BY ALL
"""

IN_FILE_ORDER = {
    "compliance_by_district": COMPLIANCE_BY_DISTRICT,
    "link_assessments": in_file_order(LINK_ASSESSMENTS),
    "class_rates": in_file_order(CLASS_RATES),
    "top_repeat_properties": in_file_order(TOP_REPEAT_PROPERTIES),
    "repeat_owner_portfolios": in_file_order(REPEAT_OWNER_PORTFOLIOS),
    "owner_coverage": in_file_order(OWNER_COVERAGE),
    "link_permits": in_file_order(LINK_PERMITS),
}

