"""Reference SQL (DuckDB dialect) stating what each photo job returns.

Each constant is a straightforward, unscalable statement of one job's result
over the raw ``places`` and ``photos`` tables; tests run it in DuckDB and
compare with the Spark job.  Shared steps are written once as CTE text.
"""

# Trim every character up to U+0020 from both ends of a value.
_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _trim(expr: str) -> str:
    return _TRIM.format(expr)


def _name(piece: str) -> str:
    return f"replace({_trim(piece)}, '+', ' ')"


# URL pieces after dropping trailing '/'; the empty piece before the leading '/' counts.
_PIECES = ("CASE WHEN regexp_replace(place_url, '/+$', '') = '' THEN []::VARCHAR[] "
           "ELSE string_split(regexp_replace(place_url, '/+$', ''), '/') END")

DIMENSION_CTE = f"""
dim_rows AS (
  SELECT place_id, place_name, place_type_id, place_url, {_PIECES} AS pieces
  FROM places
),
dim_valid AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC) AS rn
  FROM dim_rows
  WHERE (place_type_id = '7' AND len(pieces) = 4) OR (place_type_id = '22' AND len(pieces) = 5)
),
dim AS (
  SELECT place_id, place_name, place_type_id, place_url,
         {_trim(f"concat_ws(', ', {_name('pieces[4]')}, {_name('pieces[3]')}, {_name('pieces[2]')})")}
           AS locality_key,
         {_name('pieces[2]')} AS country,
         {_name('pieces[3]')} AS region
  FROM dim_valid WHERE rn = 1
)"""

_PARTS = (f"list_filter(list_transform(string_split(coalesce(place_name, ''), ','), lambda p: {_trim('p')}), "
          "lambda p: p <> '')")
_SQUEEZED = f"list_transform({_PARTS}, lambda p: replace(p, ' ', ''))"
_INITIALS = (f"lower(array_to_string(list_transform(list_filter(string_split(({_PARTS})[-1], ' '), "
             "lambda w: w <> ''), lambda w: w[1]), ''))")

STOP_WORDS_CTE = f"""
stops AS (
  SELECT place_id, locality_key, country,
         CASE WHEN len({_PARTS}) = 0 THEN {_SQUEEZED}
              ELSE list_append({_SQUEEZED}, {_INITIALS}) END AS stop_words
  FROM dim
)"""

JOINED_CTE = """
joined AS (
  SELECT p.photo_id, p.owner, p.tags, p.place_id, p.accuracy, d.locality_key, d.place_name,
         d.country
  FROM photos p JOIN dim d ON p.place_id = d.place_id
)"""

CLEANED_CTE = """
cleaned AS (
  SELECT p.photo_id, p.place_id, s.locality_key, s.country,
         list_filter(string_split(coalesce(p.tags, ''), ' '),
                     lambda t: t <> '' AND NOT regexp_full_match(t, '[0-9]+')
                               AND NOT list_contains(list_transform(s.stop_words, lambda w: lower(w)), lower(t)))
           AS tag_list
  FROM photos p JOIN stops s ON p.place_id = s.place_id
)"""

TAG_COUNTS_CTE = """
tag_counts AS (
  SELECT locality_key, tag, count(*) AS n
  FROM (SELECT locality_key, unnest(tag_list) AS tag FROM cleaned)
  GROUP BY locality_key, tag
)"""

COUNTS_CTE = """
counts AS (
  SELECT locality_key, split_part(locality_key, ',', 1) AS locality, count(*) AS n_photos
  FROM joined WHERE accuracy IS NOT NULL GROUP BY locality_key
)"""

_BASE = f"WITH {DIMENSION_CTE},\n{STOP_WORDS_CTE},\n{JOINED_CTE},\n{CLEANED_CTE},\n{TAG_COUNTS_CTE},\n{COUNTS_CTE}"

VALID_PLACES_SQL = f"""{_BASE}
SELECT place_id, place_name, place_type_id, place_url, locality_key FROM dim"""

PLACE_LOCALITY_KEY_SQL = f"""{_BASE}
SELECT place_id, locality_key, split_part(locality_key, ',', 1) AS locality,
       place_type_id = '22' AS is_neighbourhood
FROM dim"""

PLACE_STOP_WORDS_SQL = f"""{_BASE}
SELECT place_id, stop_words FROM stops"""

PLACE_LOCALITY_NAMES_SQL = f"""
WITH r AS (SELECT place_id, place_type_id, {_PIECES} AS pieces FROM places
           WHERE place_url IS NOT NULL AND place_url <> '' AND place_type_id IN ('7', '22'))
SELECT place_id,
       trim(replace(CASE WHEN place_type_id = '7' THEN
                           CASE WHEN len(pieces) >= 1 THEN pieces[-1] END
                         ELSE CASE WHEN len(pieces) >= 2 THEN pieces[-2] END END, '+', ' ')) AS locality
FROM r"""

PHOTOS_WITH_LOCALITY_SQL = f"""{_BASE}
SELECT photo_id, owner, tags, place_id, accuracy, locality_key, place_name FROM joined"""

CLEAN_PHOTO_TAGS_SQL = f"""{_BASE}
SELECT photo_id, place_id, locality_key, tag_list FROM cleaned"""

PHOTOS_PER_LOCALITY_KEY_SQL = f"""{_BASE}
SELECT locality_key, n_photos FROM counts"""

PHOTOS_PER_LOCALITY_SQL = f"""{_BASE}
SELECT locality_key, locality, n_photos FROM counts"""

TOP_LOCALITIES_SQL = f"""{_BASE}
SELECT CAST(row_number() OVER (ORDER BY n_photos DESC, locality_key) AS INTEGER) AS rank,
       locality_key, locality, n_photos
FROM counts ORDER BY n_photos DESC, locality_key LIMIT 50"""

LOCALITY_TAG_COUNTS_SQL = f"""{_BASE}
SELECT locality_key, tag, n FROM tag_counts"""

TOP_TAGS_PER_LOCALITY_SQL = f"""{_BASE}
SELECT locality_key, rank, tag, n FROM (
  SELECT locality_key, tag, n,
         CAST(row_number() OVER (PARTITION BY locality_key ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM tag_counts) WHERE rank <= 10"""

TOP_LOCALITIES_WITH_TAGS_SQL = f"""{_BASE},
all_counts AS (
  SELECT locality_key, split_part(locality_key, ',', 1) AS locality, count(*) AS n_photos
  FROM joined GROUP BY locality_key
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY n_photos DESC, locality_key) AS INTEGER) AS rank, *
  FROM all_counts ORDER BY n_photos DESC, locality_key LIMIT 50
),
ranked_tags AS (
  SELECT locality_key, tag, n,
         row_number() OVER (PARTITION BY locality_key ORDER BY n DESC, tag) AS r
  FROM tag_counts
),
lists AS (
  SELECT locality_key, list({{'tag': tag, 'n': n}} ORDER BY r) AS top_tags
  FROM ranked_tags WHERE r <= 10 GROUP BY locality_key
)
SELECT t.rank, t.locality_key, t.locality, t.n_photos,
       coalesce(l.top_tags, []::STRUCT(tag VARCHAR, n BIGINT)[]) AS top_tags
FROM top t LEFT JOIN lists l ON t.locality_key = l.locality_key"""

PHOTO_REJECTS_SQL = f"""{_BASE}
SELECT status, count(*) AS n_rows FROM (
  SELECT CASE WHEN p.place_id IS NULL THEN 'short'
              WHEN d.place_id IS NULL THEN 'no_place'
              WHEN p.accuracy IS NULL THEN 'tags_only'
              ELSE 'counted' END AS status
  FROM photos p LEFT JOIN dim d ON p.place_id = d.place_id)
GROUP BY status"""

PHOTO_INTAKE_SQL = """
SELECT photo_id, owner, tags, date_taken, place_id, accuracy, accuracy IS NOT NULL AS complete,
       CAST(len(list_filter(string_split(coalesce(tags, ''), ' '), lambda t: t <> '')) AS INTEGER) AS tag_count
FROM photos WHERE place_id IS NOT NULL"""

PHOTOS_PER_COUNTRY_SQL = f"""{_BASE},
c AS (SELECT j.country, d.region, j.locality_key FROM joined j JOIN dim d ON j.place_id = d.place_id
      WHERE j.accuracy IS NOT NULL)
SELECT country, region, count(*) AS n_photos, count(DISTINCT locality_key) AS n_localities
FROM c GROUP BY country, region
UNION ALL
SELECT country, NULL AS region, count(*) AS n_photos, count(DISTINCT locality_key) AS n_localities
FROM c GROUP BY country"""

TOP_LOCALITIES_PER_COUNTRY_SQL = f"""{_BASE},
c AS (SELECT country, locality_key, count(*) AS n_photos FROM joined
      WHERE accuracy IS NOT NULL GROUP BY country, locality_key)
SELECT country, rank, locality_key, n_photos FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n_photos DESC, locality_key) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10"""

TOP_TAGS_PER_COUNTRY_SQL = f"""{_BASE},
c AS (SELECT country, tag, count(*) AS n
      FROM (SELECT country, unnest(tag_list) AS tag FROM cleaned) GROUP BY country, tag)
SELECT country, rank, tag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY n DESC, tag) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10"""

LOCALITIES_SHARING_NAME_SQL = f"""{_BASE}
SELECT locality, count(*) AS n_keys, sum(n_photos)::BIGINT AS n_photos
FROM counts GROUP BY locality HAVING count(*) >= 2"""

LOCALITY_COUNTS_TEXT_SQL = f"""{_BASE}
SELECT row_number() OVER (ORDER BY locality_key) AS seq,
       locality || chr(9) || CAST(n_photos AS VARCHAR) AS line
FROM counts"""

TAG_REPORT_TEXT_SQL = TOP_LOCALITIES_WITH_TAGS_SQL.replace(
    "SELECT t.rank, t.locality_key, t.locality, t.n_photos,\n"
    "       coalesce(l.top_tags, []::STRUCT(tag VARCHAR, n BIGINT)[]) AS top_tags",
    "SELECT CAST(t.rank AS BIGINT) AS seq,\n"
    "       t.locality || chr(9) || CAST(t.n_photos AS VARCHAR) || chr(9) ||\n"
    "       coalesce(array_to_string(list_transform(l.top_tags,\n"
    "         lambda x: ' (' || x.tag || ':' || CAST(x.n AS VARCHAR) || ')'), ' '), '') AS line")

LOCALITY_SHARDS_SQL = f"""{_BASE},
s AS (SELECT locality_key, n_photos,
             CASE WHEN substr(locality_key, 1, 1) < 'I' THEN 0
                  WHEN substr(locality_key, 1, 1) < 'P' THEN 1
                  WHEN substr(locality_key, 1, 1) < 'U' THEN 2
                  WHEN substr(locality_key, 1, 1) < 'Y' THEN 3
                  WHEN substr(locality_key, 1, 1) < 'Z' THEN 4 ELSE 5 END::INTEGER AS shard
      FROM counts)
SELECT shard, row_number() OVER (PARTITION BY shard ORDER BY locality_key) AS pos, locality_key, n_photos
FROM s"""
