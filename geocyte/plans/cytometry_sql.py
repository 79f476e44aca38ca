"""Reference SQL (DuckDB dialect) stating what the non-iterative cytometry jobs return.

Straightforward statements over the raw ``measurements``, ``experiments``,
``start_centres`` and ``cluster_models`` tables; tests run them in DuckDB and
compare with the Spark jobs.  Distances are summed in feature order, as the
jobs do, so ties and cut-offs agree exactly.
"""

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_MARKERS = ("cd48, ly6g, cd117, sca1, cd11b, cd150, cd11c, b220, ly6c, "
            "marker_9, marker_10, marker_11, marker_12, marker_13")
_PRESENT = " AND ".join(f"{m.strip()} IS NOT NULL" for m in _MARKERS.split(","))
_INT = "regexp_full_match(coalesce({0}, ''), ' *[+-]?[0-9]+ *')"


def _parsed(col: str) -> str:
    return f"CASE WHEN {_INT.format(col)} THEN TRY_CAST(trim({col}) AS INTEGER) END"


CELLS_CTE = f"""
cells AS (
  SELECT sample, {_parsed('fsc_a')} AS fsc_a, {_parsed('ssc_a')} AS ssc_a, {_MARKERS}
  FROM measurements
  WHERE sample <> 'sample' AND {_PRESENT}
    AND {_parsed('fsc_a')} IS NOT NULL AND {_parsed('ssc_a')} IS NOT NULL
),
valid AS (
  SELECT * FROM cells WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
)"""

EXPERIMENTS_CTE = f"""
exp_rows AS (
  SELECT sample, date, experiment, day, subject, kind, instrument,
         CASE WHEN regexp_replace(researchers, ';+$', '') = '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(regexp_replace(researchers, ';+$', ''), ';'),
                                  lambda x: {_TRIM.format('x')}) END AS researcher_list
  FROM experiments
  WHERE sample <> 'sample' AND date IS NOT NULL AND experiment IS NOT NULL AND day IS NOT NULL
    AND subject IS NOT NULL AND kind IS NOT NULL AND instrument IS NOT NULL
    AND researchers IS NOT NULL AND researchers <> ''
),
pairs AS (SELECT sample, unnest(researcher_list) AS researcher FROM exp_rows),
per_sample AS (SELECT sample, count(*) AS n FROM valid GROUP BY sample),
credited AS (SELECT s.sample, p.researcher, s.n FROM per_sample s JOIN pairs p ON s.sample = p.sample),
totals AS (SELECT researcher, sum(n)::BIGINT AS n FROM credited GROUP BY researcher)"""

_BASE = f"WITH {CELLS_CTE},\n{EXPERIMENTS_CTE}"


def _nearest_cte(source: str, name: str, centres: str) -> str:
    """Points of ``source`` with nearest centre of ``centres`` (cluster_id, centre)."""
    return f"""
{name}_pts AS (SELECT row_number() OVER () AS pid, * FROM {source}),
{name}_d AS (
  SELECT p.*, c.* EXCLUDE (centre),
         sqrt((p.ly6c - c.centre[1]) * (p.ly6c - c.centre[1])
              + (p.cd11b - c.centre[2]) * (p.cd11b - c.centre[2])
              + (p.sca1 - c.centre[3]) * (p.sca1 - c.centre[3])) AS dist
  FROM {name}_pts p, ({centres}) c
),
{name} AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY dist, cluster_id) AS r FROM {name}_d)
  WHERE r = 1
)"""


_START = "SELECT DISTINCT cluster_id, centre FROM start_centres WHERE set_id = 's3_k4'"
_MODEL_K4 = "SELECT DISTINCT cluster_id, n, centre FROM cluster_models WHERE model_id = 'm_k4'"
_MODEL_K8 = "SELECT DISTINCT cluster_id, centre FROM cluster_models WHERE model_id = 'm_k8'"

VALID_MEASUREMENTS_SQL = f"""{_BASE}
SELECT * FROM valid"""

MEASUREMENT_INTAKE_SQL = f"""{_BASE}
SELECT * FROM cells"""

EXPERIMENT_INTAKE_SQL = f"""{_BASE}
SELECT * FROM exp_rows"""

SAMPLE_RESEARCHERS_SQL = f"""{_BASE}
SELECT * FROM pairs"""

MEASUREMENTS_PER_SAMPLE_SQL = f"""{_BASE}
SELECT * FROM per_sample"""

RESEARCHER_SAMPLE_COUNTS_SQL = f"""{_BASE}
SELECT * FROM credited"""

MEASUREMENTS_PER_RESEARCHER_SQL = f"""{_BASE}
SELECT * FROM totals"""

RANK_RESEARCHERS_SQL = f"""{_BASE}
SELECT row_number() OVER (ORDER BY n DESC, researcher) AS rank, researcher, n FROM totals"""

RESEARCHER_COUNTS_TEXT_SQL = f"""{_BASE}
SELECT row_number() OVER (ORDER BY n DESC, researcher) AS seq,
       researcher || chr(9) || CAST(n AS VARCHAR) AS line
FROM totals"""

MEASUREMENT_REJECTS_SQL = f"""{_BASE},
status AS (
  SELECT m.sample,
         CASE WHEN m.sample = 'sample' THEN 'header'
              WHEN NOT ({_PRESENT.replace(' IS NOT NULL', ' IS NOT NULL')}) THEN 'short'
              WHEN {_parsed('fsc_a')} IS NULL OR {_parsed('ssc_a')} IS NULL THEN 'scatter'
              WHEN NOT ({_parsed('fsc_a')} BETWEEN 1 AND 150000 AND {_parsed('ssc_a')} BETWEEN 1 AND 150000)
                THEN 'range'
              WHEN m.sample NOT IN (SELECT sample FROM pairs) THEN 'no_experiment'
              ELSE 'credited' END AS status
  FROM measurements m
)
SELECT sample, status, count(*) AS n_rows FROM status GROUP BY sample, status"""

MARKER_FEATURES_SQL = f"""{_BASE}
SELECT sample, [ly6c, cd11b, sca1] AS features FROM valid"""

ASSIGN_CLUSTERS_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _START)}
SELECT sample, [ly6c, cd11b, sca1] AS features, cluster_id, dist FROM near"""

CLUSTER_SIZES_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _START)}
SELECT cluster_id, count(*) AS n FROM near GROUP BY cluster_id"""

CLUSTER_MEANS_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _START)},
m AS (SELECT cluster_id, count(*) AS n, avg(ly6c) AS a, avg(cd11b) AS b, avg(sca1) AS c
      FROM near GROUP BY cluster_id)
SELECT s.cluster_id, coalesce(m.n, 0) AS n,
       CASE WHEN m.n IS NULL THEN s.centre ELSE [m.a, m.b, m.c] END AS centre
FROM ({_START}) s LEFT JOIN m ON s.cluster_id = m.cluster_id"""

CLUSTER_SUMMARY_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _START)},
m AS (SELECT cluster_id, count(*) AS n FROM near GROUP BY cluster_id)
SELECT s.cluster_id, m.n, s.centre FROM ({_START}) s JOIN m ON s.cluster_id = m.cluster_id"""

CLASSIFY_CELLS_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _MODEL_K8)}
SELECT sample, fsc_a, ssc_a, cluster_id, dist FROM near"""

SAMPLE_CLUSTER_COMPOSITION_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _MODEL_K8)},
c AS (SELECT sample, cluster_id, count(*) AS n FROM near GROUP BY sample, cluster_id)
SELECT sample, cluster_id, n, n / sum(n) OVER (PARTITION BY sample) AS share FROM c"""

CLUSTER_MODEL_INTAKE_SQL = """
SELECT DISTINCT cluster_id, n, CAST(floor(n * CAST(0.1 AS DOUBLE)) AS BIGINT) AS quota,
       centre[1] AS ly6c, centre[2] AS cd11b, centre[3] AS sca1
FROM cluster_models WHERE model_id = 'm_small'"""

ATTACH_TRIM_QUOTA_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _MODEL_K4)}
SELECT sample, [ly6c, cd11b, sca1] AS features, cluster_id, dist,
       CAST(floor(n * CAST(0.1 AS DOUBLE)) AS BIGINT) AS quota
FROM near"""

_ORDERED = f"""{_BASE},
{_nearest_cte('valid', 'near', _MODEL_K4)},
ordered AS (
  SELECT *, CAST(floor(n * CAST(0.1 AS DOUBLE)) AS BIGINT) AS quota,
         row_number() OVER (PARTITION BY cluster_id
                            ORDER BY dist DESC, ly6c DESC, cd11b DESC, sca1 DESC, sample) AS pos
  FROM near
)"""

TRIM_OUTLIERS_SQL = f"""{_ORDERED}
SELECT sample, [ly6c, cd11b, sca1] AS features, cluster_id, dist FROM ordered WHERE pos > quota"""

TRIMMED_CELLS_SQL = f"""{_ORDERED}
SELECT cluster_id, pos, sample, [ly6c, cd11b, sca1] AS features, dist FROM ordered WHERE pos <= quota"""

MARKER_MEANS_PER_CLUSTER_SQL = f"""{_BASE},
{_nearest_cte('valid', 'near', _MODEL_K8)}
SELECT cluster_id, count(*) AS n, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1
FROM near GROUP BY cluster_id"""
