"""DuckDB SQL stating the expected result of the catalogue jobs, for testing them.

Each constant is a complete query over the input tables registered as views under their
own names (``landings_raw``, ``sample_feed``).  The SQL restates the cleaning rules in
DuckDB's dialect: strings are stripped of the same white space, numbers must have the same
decimal shape, dates are checked by ``strptime``, and amounts are formatted with
``format('{:,.2f}')``, which rounds the exact binary value half to even.
"""

from __future__ import annotations

import datetime as dt

from meteorica.functions.classes import GROUP_DESCRIPTIONS

# The values below state the rules anew instead of taking them from the jobs' own modules, so
# that a wrong value there shows up as a difference.

# Groups by the prefixes of a class code, in the order they are tried.
BARE_PREFIXES = ((("L",), "L-type"), (("H",), "H-type"))
LONG_PREFIXES = (
    (("LL",), "LL-type"),
    (("CI", "CM", "CR", "CO", "CV", "CK"), "Carbonaceous"),
    (("EH", "EL"), "Enstatite"),
    (("Iron", "IAB", "IC", "IID", "IIE", "IIF", "IIG", "IIIAB", "IVA", "IVB"), "Iron"),
    (("Mesosiderite",), "Mesosiderite"),
    (("Martian",), "Martian"),
    (("Lunar",), "Lunar"),
    (("Pallasite",), "Pallasite"),
    (("Howardite", "Eucrite", "Diogenite", "Angrite", "Aubrite", "Ureilite"), "Achondrite"),
)
UNCLASSIFIED = ("Unknown", "Stone-uncl", "Chondrite-ung")

# Colours of the groups in legend order, and of two raw classes of the second source.
GROUP_COLORS = (
    ("L-type", "#FF6B6B"), ("H-type", "#4ECDC4"), ("LL-type", "#45B7D1"), ("Carbonaceous", "#96CEB4"), ("Enstatite", "#FFEEAD"),
    ("Achondrite", "#D4A5A5"), ("Iron", "#9A8C98"), ("Mesosiderite", "#C9ADA7"), ("Martian", "#F08080"), ("Lunar", "#87CEEB"),
    ("Pallasite", "#DDA0DD"), ("Unknown", "#808080"), ("Other", "#FFFFFF"),
)
OTHER_COLOR = "#FFFFFF"
SAMPLE_COLORS = (("Iron, ungrouped", "red"), ("L-chondrite", "blue"))

# Mass bands in grams, closed on the right: (above, up to, label, column of the matrix).
BANDS = (
    (0, 10, "Microscopic (0-10g)", "microscopic"),
    (10, 100, "Small (10-100g)", "small"),
    (100, 1000, "Medium (100g-1kg)", "medium"),
    (1000, 10000, "Large (1-10kg)", "large"),
    (10000, 1000000, "Very Large (10kg-1t)", "very_large"),
    (1000000, "1e308", "Massive (>1t)", "massive"),
)

# Whole days within the range of nanosecond timestamps.
FIRST_DAY, LAST_DAY = dt.date(1677, 9, 22), dt.date(2262, 4, 11)
DECIMAL_NUMBER = r"^[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?$"
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


WS = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def number(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_matches({t}, {_q(DECIMAL_NUMBER)}) AND NOT isinf(try_cast({t} AS DOUBLE)) "
        f"THEN try_cast({t} AS DOUBLE) END)"
    )


# The three readable date forms, each written out separately.
ISO_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?$"
US_FORM = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M$"
BARE_FORM = r"^[0-9]{4}$"


def date_digits(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_matches({t}, {_q(ISO_FORM)}) THEN regexp_replace({t}, {_q(ISO_FORM)}, '\\1\\2\\3') "
        f"WHEN regexp_matches({t}, {_q(US_FORM)}) THEN regexp_replace({t}, {_q(US_FORM)}, '\\3\\1\\2') "
        f"WHEN regexp_matches({t}, {_q(BARE_FORM)}) THEN {t} || '0101' END)"
    )


def year_of(digits: str, bounded: bool = True) -> str:
    lo, hi = (FIRST_DAY, LAST_DAY) if bounded else (dt.date(1, 1, 1), None)
    d = f"CAST(try_strptime({digits}, '%Y%m%d') AS DATE)"
    upper = f" AND {d} <= DATE '{hi:%Y-%m-%d}'" if hi else ""
    return f"CAST(year(CASE WHEN {d} >= DATE '{lo.year:04d}-{lo.month:02d}-{lo.day:02d}'{upper} THEN {d} END) AS INTEGER)"


def classify(x: str, prefixes=BARE_PREFIXES + LONG_PREFIXES) -> str:
    t = strip(x)
    tests = [(" OR ".join(f"starts_with({t}, {_q(v)})" for v in values), group) for values, group in prefixes]
    tests += [(f"{x} IS NULL OR {t} IN ({', '.join(map(_q, UNCLASSIFIED))})", "Unknown")]
    return "CASE " + " ".join(f"WHEN {test} THEN {_q(group)}" for test, group in tests) + " ELSE 'Other' END"


def mass_category(m: str) -> str:
    whens = " ".join(
        f"WHEN {m} > {lo} AND {m} <= {hi} THEN {_q(label)}"
        for lo, hi, label, _ in BANDS
    )
    return f"(CASE {whens} END)"


def band_ordinal(m: str) -> str:
    whens = " ".join(
        f"WHEN {m} > {lo} AND {m} <= {hi} THEN {i}"
        for i, (lo, hi, *_) in enumerate(BANDS, start=1)
    )
    return f"CAST(CASE {whens} END AS INTEGER)"


def grams(m: str, sep: str = " ") -> str:
    return f"(CASE WHEN {m} IS NULL THEN 'Unknown' ELSE format('{{:,.2f}}', {m}) || {_q(sep + 'g')} END)"


def mass_units(m: str) -> str:
    return (
        f"(CASE WHEN {m} >= 1e6 THEN format('{{:.2f}}', {m} / 1e6) || ' tonnes' "
        f"WHEN {m} >= 1e3 THEN format('{{:.2f}}', {m} / 1e3) || ' kg' ELSE format('{{:.2f}}', {m}) || ' g' END)"
    )


def century(y: str) -> str:
    return f"coalesce(CAST(CAST(floor({y} / 100) + 1 AS BIGINT) AS VARCHAR) || 'th Century', 'Unknown')"


def year_text(y: str) -> str:
    return f"coalesce(CAST({y} AS VARCHAR), 'Unknown')"


def year_bin(y: str, width: int = 5) -> str:
    return f"CAST(floor({y} / {width}) * {width} AS INTEGER)"


def palette(x: str, pairs, default: str | None = None) -> str:
    whens = " ".join(f"WHEN {x} = {_q(k)} THEN {_q(v)}" for k, v in pairs)
    other = _q(default) if default is not None else "NULL"
    return f"(CASE {whens} ELSE {other} END)"


CATALOGUE_CTE = f"""
converted AS (
  SELECT row_id, name, id, nametype, recclass, fall, geolocation,
         {number('mass')} AS mass, {number('reclat')} AS reclat, {number('reclong')} AS reclong,
         {date_digits('year')} AS year_digits
  FROM landings_raw
),
kept AS (
  SELECT row_id, name, id, nametype, recclass, mass, fall, {year_of('year_digits')} AS year,
         reclat, reclong, geolocation, {classify('recclass')} AS recclass_clean
  FROM converted
  WHERE mass IS NOT NULL AND reclat IS NOT NULL AND reclong IS NOT NULL
),
catalogue AS (
  SELECT *, {mass_category('mass')} AS mass_category, {century('year')} AS century,
         {grams('mass')} AS mass_formatted, {year_text('year')} AS year_formatted
  FROM kept
)"""


def with_catalogue(body: str) -> str:
    return f"WITH {CATALOGUE_CTE}\n{body}"


BUILD_CATALOGUE_SQL = with_catalogue(
    "SELECT row_id, name, id, nametype, recclass, mass, fall, year, reclat, reclong, geolocation, "
    "recclass_clean, mass_category, century, mass_formatted, year_formatted FROM catalogue"
)

COERCE_NUMBER_SQL = (
    f"SELECT row_id, {number('mass')} AS mass, {number('reclat')} AS reclat, {number('reclong')} AS reclong "
    "FROM landings_raw"
)

DROP_INCOMPLETE_SQL = f"SELECT * FROM ({COERCE_NUMBER_SQL}) WHERE mass IS NOT NULL AND reclat IS NOT NULL AND reclong IS NOT NULL"

PARSE_YEAR_SQL = (
    f"SELECT row_id, {year_of(date_digits('year'))} AS year, {year_of(date_digits('year'), False)} AS year_unbounded "
    "FROM landings_raw"
)

CLASSIFY_SQL = f"SELECT row_id, {classify('recclass')} AS recclass_clean FROM landings_raw"

CLASSIFY_SPECIFIC_FIRST_SQL = f"SELECT row_id, {classify('recclass', LONG_PREFIXES + BARE_PREFIXES)} AS recclass_clean FROM landings_raw"

MASS_CATEGORY_SQL = (
    f"SELECT row_id, {mass_category('m')} AS mass_category, {band_ordinal('m')} AS band_ordinal "
    f"FROM (SELECT row_id, {number('mass')} AS m FROM landings_raw)"
)

CENTURY_LABEL_SQL = f"SELECT row_id, {century(year_of(date_digits('year')))} AS century FROM landings_raw"

FORMAT_GRAMS_SQL = (
    f"SELECT row_id, {grams('m')} AS mass_formatted, {grams('m', '')} AS mass_formatted_dashboard "
    f"FROM (SELECT row_id, {number('mass')} AS m FROM landings_raw)"
)

FORMAT_YEAR_SQL = f"SELECT row_id, {year_text(year_of(date_digits('year')))} AS year_formatted FROM landings_raw"

YEAR_BIN_SQL = f"SELECT row_id, {year_bin(year_of(date_digits('year')))} AS year_bin FROM landings_raw"

FORMAT_MASS_UNITS_SQL = with_catalogue(f"SELECT row_id, {mass_units('mass')} AS mass_with_units FROM catalogue")

MARKER_SIZE_SQL = with_catalogue("SELECT row_id, CASE WHEN mass > -1 THEN log10(mass + 1) * 2 END AS size FROM catalogue")

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS raw_rows FROM landings_raw"

CAP_ROWS_SQL = "SELECT * FROM landings_raw ORDER BY row_id LIMIT 50000"

HAS_ROWS_SQL = with_catalogue("SELECT count(*) > 0 AS has_rows FROM catalogue")

CATALOGUE_COUNTS_SQL = with_catalogue(
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM landings_raw) AS raw_rows, CAST(count(*) AS BIGINT) AS kept_rows, "
    "CAST(count(*) FILTER (WHERE mass_category IS NULL) AS BIGINT) AS no_band, "
    "CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS no_year FROM catalogue"
)

SEARCH_NAMES_SQL = with_catalogue("SELECT row_id, name FROM catalogue")

SEARCH_COUNTS_SQL = with_catalogue(
    "SELECT CAST(count(*) AS BIGINT) AS records_total, CAST(count(*) AS BIGINT) AS records_filtered FROM catalogue"
)

TABLE_COLUMNS_SQL = "name, recclass, recclass_clean, mass_formatted, year_formatted, reclat, reclong, fall"

TABLE_VIEW_SQL = with_catalogue(f"SELECT row_id, {TABLE_COLUMNS_SQL} FROM catalogue")

PAGINATE_SQL = with_catalogue(
    f"SELECT CAST(row_number() OVER (ORDER BY row_id) - 1 AS BIGINT) AS position, row_id, {TABLE_COLUMNS_SQL} "
    "FROM catalogue ORDER BY row_id LIMIT 10"
)

DISPLAY_VIEW_SQL = with_catalogue(
    f"SELECT row_id, name AS meteorite_name, recclass AS classification, recclass_clean AS group_class, "
    f"{grams('mass', '')} AS mass, year_formatted AS discovered, reclat AS latitude, reclong AS longitude, "
    "fall AS find_fall FROM catalogue"
)

SORT_BY_YEAR_SQL = with_catalogue(
    "SELECT CAST(row_number() OVER (ORDER BY year ASC NULLS LAST, row_id) - 1 AS BIGINT) AS position, row_id, year "
    "FROM catalogue"
)

_GROUPS_VALUES = ", ".join(
    f"({i}, {_q(g)}, {_q(c)}, {_q(GROUP_DESCRIPTIONS[g])})" for i, (g, c) in enumerate(GROUP_COLORS, start=1)
)

CLASS_DIMENSION_SQL = with_catalogue(
    f"""SELECT CAST(d.ordinal AS INTEGER) AS ordinal, d.recclass_clean, d.color,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n, d.description
FROM (VALUES {_GROUPS_VALUES}) AS d(ordinal, recclass_clean, color, description)
LEFT JOIN (SELECT recclass_clean, count(*) AS n FROM catalogue GROUP BY 1) n USING (recclass_clean)"""
)

LOOKUP_CLASS_SQL = with_catalogue(
    f"SELECT row_id, recclass_clean, {palette('recclass_clean', GROUP_COLORS, OTHER_COLOR)} AS color FROM catalogue"
)

_BANDS_VALUES = ", ".join(f"({i}, {_q(label)})" for i, (_, _, label, _) in enumerate(BANDS, start=1))

CLASS_MASS_CELLS_CTE = f"""cells AS (
  SELECT g.recclass_clean, b.mass_category, CAST(b.band_ordinal AS INTEGER) AS band_ordinal,
         CAST(count(c.row_id) AS BIGINT) AS n
  FROM (SELECT DISTINCT recclass_clean FROM catalogue) g
  CROSS JOIN (VALUES {_BANDS_VALUES}) AS b(band_ordinal, mass_category)
  LEFT JOIN catalogue c ON c.recclass_clean = g.recclass_clean AND c.mass_category = b.mass_category
  GROUP BY ALL
)"""

CLASS_MASS_COUNTS_SQL = f"WITH {CATALOGUE_CTE},\n{CLASS_MASS_CELLS_CTE}\nSELECT recclass_clean, mass_category, band_ordinal, n FROM cells"

CLASS_MASS_MATRIX_SQL = with_catalogue(
    "SELECT recclass_clean, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE mass_category = {_q(label)}) AS BIGINT) AS {col}"
        for _, _, label, col in BANDS
    )
    + " FROM catalogue GROUP BY recclass_clean"
)

RADIAL_SERIES_SQL = (
    f"WITH {CATALOGUE_CTE},\n{CLASS_MASS_CELLS_CTE}\n"
    f"SELECT band_ordinal, mass_category, recclass_clean, n, "
    f"{palette('recclass_clean', GROUP_COLORS, OTHER_COLOR)} AS color FROM cells"
)

TIMELINE_BY_GROUP_SQL = with_catalogue(
    f"SELECT {year_bin('year', 1)} AS year_bin, recclass_clean, CAST(count(*) AS BIGINT) AS n, "
    f"{palette('recclass_clean', GROUP_COLORS, OTHER_COLOR)} AS color "
    "FROM catalogue WHERE year IS NOT NULL GROUP BY ALL"
)

TIMELINE_BY_RAW_CLASS_SQL = (
    f"SELECT year_bin, recclass, CAST(count(*) AS BIGINT) AS n, {palette('recclass', SAMPLE_COLORS)} AS color "
    f"FROM (SELECT {year_bin(year_of(date_digits('year')), 1)} AS year_bin, recclass FROM landings_raw) "
    "WHERE year_bin IS NOT NULL GROUP BY ALL"
)

MAP_POINTS_SQL = with_catalogue(
    f"SELECT row_id, reclat, reclong, recclass, CASE WHEN mass > -1 THEN log10(mass + 1) * 2 END AS size, name, "
    f"{mass_units('mass')} AS mass_with_units, year_formatted, fall, {palette('recclass', GROUP_COLORS)} AS color "
    "FROM catalogue"
)

# Every specimen competes in its square at every zoom level; the lowest level it wins counts.
MAP_DETAIL_LEVELS_SQL = with_catalogue("""
, zooms AS (SELECT unnest(range(17)) AS z),
squares AS (
  SELECT row_id, mass, z, (CAST(floor(32 * 2 ** z * (reclong + 180) / 360) AS BIGINT) % (32 << z) + (32 << z)) % (32 << z) AS x,
         CASE WHEN reclat > 85.0511 THEN 0 WHEN reclat < -85.0511 THEN (32 << z) - 1
              ELSE CAST(floor(32 * 2 ** z * (0.5 - ln(tan(pi() / 4 + reclat * pi() / 360)) / (2 * pi()))) AS BIGINT) END AS y
  FROM catalogue, zooms
),
ranked AS (SELECT row_id, z, row_number() OVER (PARTITION BY z, x, y ORDER BY mass DESC, row_id) AS place FROM squares)
SELECT row_id, CAST(min(z) FILTER (place = 1) AS INTEGER) AS min_zoom FROM ranked GROUP BY row_id""".lstrip())

_BINNED = f"binned AS (SELECT *, {year_bin('year')} AS year_bin FROM catalogue)"
_CELL = "CAST(floor(reclat / 5) AS INTEGER) AS cell_lat, CAST(floor(reclong / 5) AS INTEGER) AS cell_lon"


def with_bins(body: str) -> str:
    return f"WITH {CATALOGUE_CTE},\n{_BINNED}\n{body}"


DISTINCT_YEAR_BINS_SQL = with_bins("SELECT DISTINCT year_bin FROM binned WHERE year_bin IS NOT NULL")

FRAME_AS_OF_SQL = with_bins("SELECT row_id, year_bin, reclat, reclong FROM binned WHERE year_bin <= 1900")

CUMULATIVE_FRAMES_SQL = with_bins(
    "SELECT f.year_bin AS frame_bin, b.row_id, b.reclat, b.reclong FROM binned b "
    "JOIN (SELECT DISTINCT year_bin FROM binned WHERE year_bin IS NOT NULL) f ON b.year_bin <= f.year_bin"
)

FIRST_FRAME_SQL = with_bins("SELECT row_id, reclat, reclong FROM binned WHERE year_bin = (SELECT min(year_bin) FROM binned)")

DENSITY_GRID_SQL = with_catalogue(
    f"SELECT cell_lat, cell_lon, CAST(count(*) AS BIGINT) AS density FROM (SELECT {_CELL} FROM catalogue) GROUP BY ALL"
)

DENSITY_GRID_SMOOTHED_SQL = with_catalogue(
    f"""SELECT cell_lat + a AS cell_lat, cell_lon + b AS cell_lon,
       CAST(sum(n * (2 - abs(a)) * (2 - abs(b))) AS BIGINT) AS density
FROM (SELECT {_CELL}, count(*) AS n FROM catalogue GROUP BY ALL)
CROSS JOIN (VALUES (-1), (0), (1)) AS da(a) CROSS JOIN (VALUES (-1), (0), (1)) AS db(b)
GROUP BY 1, 2"""
)

CUMULATIVE_DENSITY_SQL = with_bins(
    f"SELECT f.year_bin AS frame_bin, {_CELL.replace('reclat', 'b.reclat').replace('reclong', 'b.reclong')}, "
    "CAST(count(*) AS BIGINT) AS n FROM binned b "
    "JOIN (SELECT DISTINCT year_bin FROM binned WHERE year_bin IS NOT NULL) f ON b.year_bin <= f.year_bin GROUP BY ALL"
)

FIRST_FRAME_DENSITY_SQL = with_bins(
    f"SELECT cell_lat, cell_lon, CAST(count(*) AS BIGINT) AS n FROM (SELECT {_CELL} FROM binned "
    "WHERE year_bin = (SELECT min(year_bin) FROM binned)) GROUP BY ALL"
)

FRAME_POINT_COUNTS_SQL = with_bins(
    "SELECT year_bin AS frame_bin, CAST(sum(count(*)) OVER (ORDER BY year_bin) AS BIGINT) AS points, "
    "CAST(count(*) AS BIGINT) AS new_points FROM binned WHERE year_bin IS NOT NULL GROUP BY year_bin"
)

EXPORT_CATALOGUE_JSON_SQL = TABLE_VIEW_SQL

EXPORT_SEARCH_CSV_SQL = with_catalogue(
    "SELECT name AS meteorite_name, recclass AS class, recclass_clean AS major_class, mass_formatted AS mass, "
    "year_formatted AS year, reclat AS lat, reclong AS long, fall AS find_fall FROM catalogue"
)

_SAMPLE_STRING = "CASE WHEN json_type(body, '$.{k}') = 'VARCHAR' THEN json_extract_string(body, '$.{k}') END"

SAMPLES_TIMELINE_SQL = f"""WITH objects AS (
  SELECT DISTINCT body FROM sample_feed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), points AS (
  SELECT CASE WHEN json_type(body, '$.year') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.year') AS INTEGER)
              WHEN json_type(body, '$.year') = 'VARCHAR'
              THEN {year_of(date_digits("json_extract_string(body, '$.year')"))} END AS year,
         {_SAMPLE_STRING.format(k='recclass')} AS recclass
  FROM objects
)
SELECT year, recclass, CAST(count(*) AS BIGINT) AS n, {palette('recclass', SAMPLE_COLORS)} AS color
FROM points WHERE year IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL: dict[str, str] = {
    "build_catalogue": BUILD_CATALOGUE_SQL,
    "coerce_number": COERCE_NUMBER_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "parse_year": PARSE_YEAR_SQL,
    "classify": CLASSIFY_SQL,
    "classify_specific_first": CLASSIFY_SPECIFIC_FIRST_SQL,
    "mass_category": MASS_CATEGORY_SQL,
    "century_label": CENTURY_LABEL_SQL,
    "format_grams": FORMAT_GRAMS_SQL,
    "format_year": FORMAT_YEAR_SQL,
    "year_bin": YEAR_BIN_SQL,
    "format_mass_units": FORMAT_MASS_UNITS_SQL,
    "marker_size": MARKER_SIZE_SQL,
    "row_count": ROW_COUNT_SQL,
    "cap_rows": CAP_ROWS_SQL,
    "has_rows": HAS_ROWS_SQL,
    "catalogue_counts": CATALOGUE_COUNTS_SQL,
    "class_dimension": CLASS_DIMENSION_SQL,
    "lookup_class": LOOKUP_CLASS_SQL,
    "class_mass_counts": CLASS_MASS_COUNTS_SQL,
    "class_mass_matrix": CLASS_MASS_MATRIX_SQL,
    "radial_series": RADIAL_SERIES_SQL,
    "timeline_by_group": TIMELINE_BY_GROUP_SQL,
    "timeline_by_raw_class": TIMELINE_BY_RAW_CLASS_SQL,
    "map_points": MAP_POINTS_SQL,
    "map_detail_levels": MAP_DETAIL_LEVELS_SQL,
    "distinct_year_bins": DISTINCT_YEAR_BINS_SQL,
    "frame_as_of": FRAME_AS_OF_SQL,
    "cumulative_frames": CUMULATIVE_FRAMES_SQL,
    "first_frame": FIRST_FRAME_SQL,
    "density_grid": DENSITY_GRID_SQL,
    "density_grid_smoothed": DENSITY_GRID_SMOOTHED_SQL,
    "cumulative_density": CUMULATIVE_DENSITY_SQL,
    "first_frame_density": FIRST_FRAME_DENSITY_SQL,
    "frame_point_counts": FRAME_POINT_COUNTS_SQL,
}
