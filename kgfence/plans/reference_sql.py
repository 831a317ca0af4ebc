"""Plain-SQL statements of what the jobs return, used to test them.

Each constant states one result in DuckDB's dialect over tables named
``triples``, ``nt_lines``, ``triple_changes`` and ``ontology_classes``.  They are
brute force on purpose (all subject pairs, whole-group windows, neighbourhood
lists compared directly): they say what the answer is, not how to compute it at
scale, and serve as the yardstick for the distributed plans.
"""

from __future__ import annotations

_NUMERIC_TYPES = (
    "'http://www.w3.org/2001/XMLSchema#double', 'http://www.w3.org/2001/XMLSchema#integer', "
    "'http://www.w3.org/2001/XMLSchema#nonNegativeInteger', 'http://kg.example.org/datatype/squareKilometre'"
)
_LOCAL = "regexp_extract({0}, '[^/]*$')"
_DECIMAL = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

NUMERIC_TRIPLES_SQL = f"""
SELECT * FROM triples
WHERE object_kind = 'literal' AND datatype IN ({_NUMERIC_TYPES})
  AND NOT contains(predicate, 'wikiPageID') AND NOT contains(predicate, 'wikiPageRevisionID')
  AND NOT contains(object, '^') AND regexp_matches(object, '[\\p{{Nd}}.][^\\p{{L}}]*$')
"""

# Distinct numeric facts by local names; value is the lexical form read as a finite decimal, else null.
NUMERIC_FACTS_SQL = f"""
SELECT subject, predicate, lexical,
       CASE WHEN regexp_matches(lexical, {_DECIMAL}) AND isfinite(TRY_CAST(trim(lexical) AS DOUBLE))
            THEN TRY_CAST(trim(lexical) AS DOUBLE) END AS value
FROM (SELECT DISTINCT {_LOCAL.format('subject')} AS subject, {_LOCAL.format('predicate')} AS predicate,
             object AS lexical FROM ({NUMERIC_TRIPLES_SQL}) n) f
"""

SUBJECT_PREDICATES_SQL = f"""
SELECT {_LOCAL.format('subject')} AS subject, {_LOCAL.format('predicate')} AS predicate
FROM ({NUMERIC_TRIPLES_SQL}) n
"""

TYPE_TOKENS_SQL = f"""
SELECT {_LOCAL.format('subject')} AS subject, {_LOCAL.format('object')} AS token FROM triples
WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND contains(object, 'http://kg.example.org/ontology')
"""
HYPERNYM_TOKENS_SQL = f"""
SELECT {_LOCAL.format('subject')} AS subject, {_LOCAL.format('object')} || 'hypernym' AS token FROM triples
WHERE predicate = 'http://lexicon.example.org/gold/hypernym'
"""

SUBJECT_TYPE_SETS_SQL = f"SELECT subject, list_sort(list(DISTINCT token)) AS types FROM ({TYPE_TOKENS_SQL}) t GROUP BY subject"
SUBJECT_HYPERNYM_SETS_SQL = (
    f"SELECT subject, list_sort(list(DISTINCT token)) AS hypernyms FROM ({HYPERNYM_TOKENS_SQL}) t GROUP BY subject")
SUBJECT_FEATURES_SQL = f"""
SELECT subject, list_sort(list(DISTINCT token)) AS features
FROM ({TYPE_TOKENS_SQL} UNION ALL {HYPERNYM_TOKENS_SQL}) t GROUP BY subject
"""

ELIGIBLE_FEATURES_SQL = f"""
SELECT subject, features FROM ({SUBJECT_FEATURES_SQL}) f
WHERE subject IN (SELECT subject FROM ({NUMERIC_FACTS_SQL}) x)
"""
ELIGIBLE_SUBJECTS_SQL = f"SELECT subject FROM ({ELIGIBLE_FEATURES_SQL}) e"

FEATURE_PROFILES_SQL = f"SELECT features, count(*) AS subjects FROM ({ELIGIBLE_FEATURES_SQL}) e GROUP BY features"

FEATURE_VOCABULARY_SQL = f"""
SELECT token, subjects, (row_number() OVER (ORDER BY subjects DESC, token) - 1)::INTEGER AS index
FROM (SELECT token, count(*) AS subjects FROM (SELECT subject, unnest(features) AS token
      FROM ({ELIGIBLE_FEATURES_SQL}) e) u GROUP BY token) c
"""

VOCABULARY_FEATURES_SQL = f"""
SELECT subject, list_sort(list(index))::INTEGER[] AS indices
FROM (SELECT subject, unnest(features) AS token FROM ({ELIGIBLE_FEATURES_SQL}) e) u
JOIN ({FEATURE_VOCABULARY_SQL}) v USING (token) GROUP BY subject
"""

MINHASH_SIGNATURES_SQL = f"""
SELECT subject,
       min(((1 + i) * 1562431131 + 117392763) % 2038074743) AS h0,
       min(((1 + i) * 1467211249 + 102948884) % 2038074743) AS h1,
       min(((1 + i) * 662969971 + 2023087525) % 2038074743) AS h2
FROM (SELECT subject, unnest(indices)::BIGINT AS i FROM ({VOCABULARY_FEATURES_SQL}) v) u GROUP BY subject
"""


def _jaccard(a: str, b: str) -> str:
    return (f"(len(list_intersect({a}, {b}))::DOUBLE / "
            f"(len({a}) + len({b}) - len(list_intersect({a}, {b})))::DOUBLE)")


_HYP = "list_sort(list_filter({0}, lambda x: contains(x, 'hypernym')))"

PAIR_SIMILARITY_SQL = f"""
SELECT a.subject AS id1, b.subject AS id2,
       CASE WHEN len({_HYP.format('a.features')}) > 0 AND {_HYP.format('a.features')} = {_HYP.format('b.features')}
            THEN 1.0::DOUBLE ELSE {_jaccard('a.features', 'b.features')} END AS similarity
FROM ({ELIGIBLE_FEATURES_SQL}) a, ({ELIGIBLE_FEATURES_SQL}) b
"""

EXACT_SIMILARITY_JOIN_SQL = f"SELECT * FROM ({PAIR_SIMILARITY_SQL}) p WHERE similarity > 0.6::DOUBLE"

DISTANCE_SIMILARITY_JOIN_SQL = f"""
SELECT * FROM (SELECT a.subject AS id1, b.subject AS id2, 1.0::DOUBLE - {_jaccard('a.features', 'b.features')} AS distance
               FROM ({ELIGIBLE_FEATURES_SQL}) a, ({ELIGIBLE_FEATURES_SQL}) b WHERE a.subject <> b.subject) p
WHERE distance < 0.45::DOUBLE
"""

LSH_SIMILARITY_JOIN_VOCABULARY_SQL = f"""
WITH v AS ({VOCABULARY_FEATURES_SQL}), h AS ({MINHASH_SIGNATURES_SQL})
SELECT * FROM (
  SELECT a.subject AS id1, b.subject AS id2, 1.0::DOUBLE - {_jaccard('va.indices', 'vb.indices')} AS distance
  FROM h a JOIN h b ON (a.h0 = b.h0 OR a.h1 = b.h1 OR a.h2 = b.h2) AND a.subject <> b.subject
  JOIN v va ON va.subject = a.subject JOIN v vb ON vb.subject = b.subject) p
WHERE distance < 0.45::DOUBLE
"""


def _cohorts(pairs_sql: str, keep_self: bool) -> str:
    """Subjects with equal closed neighbourhoods; without self-pairs, isolated subjects drop out."""
    nbrs = (f"SELECT id1 AS subject, id2 AS t FROM ({pairs_sql}) p" if keep_self else
            f"SELECT id1 AS subject, id2 AS t FROM ({pairs_sql}) p UNION "
            f"SELECT DISTINCT id1, id1 FROM ({pairs_sql}) q")
    return f"""
SELECT subject, min(subject) OVER (PARTITION BY neighbours) AS cohort_id,
       count(*) OVER (PARTITION BY neighbours) AS cohort_size
FROM (SELECT subject, list_sort(list(DISTINCT t)) AS neighbours FROM ({nbrs}) n GROUP BY subject) g
"""


NEIGHBOURHOODS_SQL = f"""
SELECT id1 AS subject, list_sort(list(id2)) AS neighbours, count(*)::INTEGER AS size
FROM ({EXACT_SIMILARITY_JOIN_SQL}) p GROUP BY id1
"""
COHORTS_SQL = _cohorts(EXACT_SIMILARITY_JOIN_SQL, True)
COHORTS_LOSSLESS_SQL = _cohorts(DISTANCE_SIMILARITY_JOIN_SQL, False)
COHORTS_VOCABULARY_SQL = _cohorts(LSH_SIMILARITY_JOIN_VOCABULARY_SQL, False)


def _cohort_facts(cohorts_sql: str) -> str:
    return f"""
SELECT f.subject, f.predicate, f.lexical, f.value, c.cohort_id
FROM ({NUMERIC_FACTS_SQL}) f JOIN ({cohorts_sql}) c USING (subject)
"""


COHORT_FACTS_SQL = _cohort_facts(COHORTS_SQL)
COHORT_PREDICATES_SQL = f"SELECT cohort_id, predicate, count(*) AS facts FROM ({COHORT_FACTS_SQL}) c GROUP BY ALL"


def _groups(cohort_facts_sql: str) -> str:
    return f"""
SELECT cohort_id, predicate, count(*) AS n, count(DISTINCT subject) AS subjects
FROM ({cohort_facts_sql}) c WHERE value IS NOT NULL GROUP BY cohort_id, predicate
"""


PROPERTY_GROUPS_SQL = _groups(COHORT_FACTS_SQL)
LARGE_GROUPS_SQL = f"SELECT * FROM ({PROPERTY_GROUPS_SQL}) g WHERE n > 10"


def _fences(valued_sql: str, keys: str) -> str:
    """Type-6 quartiles and 1.5 IQR fences per group of more than ten valued facts."""
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY value) AS r, count(*) OVER (PARTITION BY {keys}) AS n
  FROM ({valued_sql}) v WHERE value IS NOT NULL
), pos AS (
  SELECT DISTINCT {keys}, n, least(greatest(0.25 * (n + 1), 1), n)::DOUBLE AS p1,
         least(greatest(0.75 * (n + 1), 1), n)::DOUBLE AS p3 FROM ranked WHERE n > 10
), q AS (
  SELECT {keys}, n,
    max(CASE WHEN r = floor(p1) THEN value END) + (p1 - floor(p1)) *
      (max(CASE WHEN r = ceil(p1) THEN value END) - max(CASE WHEN r = floor(p1) THEN value END)) AS q1,
    max(CASE WHEN r = floor(p3) THEN value END) + (p3 - floor(p3)) *
      (max(CASE WHEN r = ceil(p3) THEN value END) - max(CASE WHEN r = floor(p3) THEN value END)) AS q3
  FROM pos JOIN ranked USING ({keys}, n) GROUP BY {keys}, n, p1, p3
)
SELECT {keys}, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""


def _outliers(valued_sql: str, keys: str, extra: str) -> str:
    return f"""
SELECT v.subject, v.predicate, v.lexical, v.value{extra}, f.n, f.q1, f.q3, f.lower, f.upper
FROM ({valued_sql}) v JOIN ({_fences(valued_sql, keys)}) f USING ({keys})
WHERE v.value < f.lower OR v.value > f.upper
"""


GROUP_QUARTILES_SQL = f"SELECT cohort_id, predicate, n, q1, q3 FROM ({_fences(COHORT_FACTS_SQL, 'cohort_id, predicate')}) f"
IQR_FENCES_SQL = _fences(COHORT_FACTS_SQL, "cohort_id, predicate")
OUTLIERS_EXACT_SQL = _outliers(COHORT_FACTS_SQL, "cohort_id, predicate", ", v.cohort_id")
OUTLIERS_LOSSLESS_SQL = _outliers(_cohort_facts(COHORTS_LOSSLESS_SQL), "cohort_id, predicate", ", v.cohort_id")
OUTLIERS_VOCABULARY_SQL = _outliers(_cohort_facts(COHORTS_VOCABULARY_SQL), "cohort_id, predicate", ", v.cohort_id")
GLOBAL_PREDICATE_OUTLIERS_SQL = _outliers(NUMERIC_FACTS_SQL, "predicate", "")

_GENERIC = ("'Activity', 'Organisation', 'Agent', 'SportsLeague', 'Person', 'Athlete', 'Event', 'Place', "
            "'PopulatedPlace', 'Region', 'Species', 'Eukaryote', 'Location'")
STRIP_SUPERTYPES_SQL = f"""
SELECT subject, list_sort(list_filter(features, lambda t: NOT list_contains([{_GENERIC}], t))) AS features
FROM ({ELIGIBLE_FEATURES_SQL}) e
"""
_STRIPPED_ELIGIBLE = f"SELECT * FROM ({STRIP_SUPERTYPES_SQL}) s WHERE len(features) > 0"


def _exact_outliers_over(eligible_sql: str) -> str:
    pairs = EXACT_SIMILARITY_JOIN_SQL.replace(ELIGIBLE_FEATURES_SQL, eligible_sql)
    return _outliers(_cohort_facts(_cohorts(pairs, True)), "cohort_id, predicate", ", v.cohort_id")


OUTLIERS_EXACT_STRIPPED_SQL = _exact_outliers_over(_STRIPPED_ELIGIBLE)

PREDICATE_VALUE_PROFILE_SQL = f"""
WITH f AS ({NUMERIC_FACTS_SQL}),
r AS (SELECT predicate, value, row_number() OVER (PARTITION BY predicate ORDER BY value) AS r,
             count(*) OVER (PARTITION BY predicate) AS n FROM f WHERE value IS NOT NULL),
pos AS (SELECT DISTINCT predicate, n, least(greatest(0.25 * (n + 1), 1), n)::DOUBLE AS p1,
               least(greatest(0.5 * (n + 1), 1), n)::DOUBLE AS p2, least(greatest(0.75 * (n + 1), 1), n)::DOUBLE AS p3
        FROM r),
q AS (SELECT predicate,
        max(CASE WHEN r = floor(p1) THEN value END) + (p1 - floor(p1)) * (max(CASE WHEN r = ceil(p1) THEN value END)
          - max(CASE WHEN r = floor(p1) THEN value END)) AS q1,
        max(CASE WHEN r = floor(p2) THEN value END) + (p2 - floor(p2)) * (max(CASE WHEN r = ceil(p2) THEN value END)
          - max(CASE WHEN r = floor(p2) THEN value END)) AS median,
        max(CASE WHEN r = floor(p3) THEN value END) + (p3 - floor(p3)) * (max(CASE WHEN r = ceil(p3) THEN value END)
          - max(CASE WHEN r = floor(p3) THEN value END)) AS q3
      FROM pos JOIN r USING (predicate, n) GROUP BY predicate, p1, p2, p3)
SELECT predicate, count(*) AS facts, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT subject) AS subjects, min(value) AS min, max(value) AS max, any_value(q.q1) AS q1,
       any_value(q.median) AS median, any_value(q.q3) AS q3
FROM f LEFT JOIN q USING (predicate) GROUP BY predicate
"""

MALFORMED_NUMERIC_LITERALS_SQL = f"""
SELECT * FROM (
  SELECT subject, predicate, lexical, datatype,
         CASE WHEN contains(lexical, '^') THEN 'caret'
              WHEN NOT regexp_matches(lexical, '[\\p{{Nd}}.][^\\p{{L}}]*$') THEN 'not_numeric'
              WHEN NOT regexp_matches(lexical, {_DECIMAL}) OR TRY_CAST(trim(lexical) AS DOUBLE) IS NULL THEN 'unparsable'
              WHEN NOT isfinite(TRY_CAST(trim(lexical) AS DOUBLE)) THEN 'not_finite' END AS reason
  FROM (SELECT DISTINCT {_LOCAL.format('subject')} AS subject, {_LOCAL.format('predicate')} AS predicate,
               object AS lexical, datatype FROM triples
        WHERE object_kind = 'literal' AND datatype IN ({_NUMERIC_TYPES})
          AND NOT contains(predicate, 'wikiPageID') AND NOT contains(predicate, 'wikiPageRevisionID')) d) r
WHERE reason IS NOT NULL
"""

LOCAL_NAME_COLLISIONS_SQL = f"""
SELECT {_LOCAL.format('subject')} AS local_name, count(*) AS iris, list_sort(list(subject)) AS subject_iris
FROM (SELECT DISTINCT subject FROM triples) s GROUP BY 1 HAVING count(*) >= 2
"""

COHORT_SUMMARY_SQL = f"""
WITH c AS ({COHORTS_SQL}), cf AS ({COHORT_FACTS_SQL}), lg AS ({LARGE_GROUPS_SQL}), o AS ({OUTLIERS_EXACT_SQL})
SELECT c.cohort_id, count(*) AS subjects,
       coalesce(any_value(f.facts), 0) AS facts, coalesce(any_value(f.predicates), 0) AS predicates,
       coalesce(any_value(g.scored), 0) AS scored_groups, coalesce(any_value(x.outliers), 0) AS outliers
FROM c
LEFT JOIN (SELECT cohort_id, count(*) AS facts, count(DISTINCT predicate) AS predicates FROM cf
           WHERE value IS NOT NULL GROUP BY cohort_id) f USING (cohort_id)
LEFT JOIN (SELECT cohort_id, count(*) AS scored FROM lg GROUP BY cohort_id) g USING (cohort_id)
LEFT JOIN (SELECT cohort_id, count(*) AS outliers FROM o GROUP BY cohort_id) x USING (cohort_id)
GROUP BY c.cohort_id
"""

OUTLIER_SUMMARY_BY_PREDICATE_SQL = f"""
WITH lg AS ({LARGE_GROUPS_SQL}), o AS ({OUTLIERS_EXACT_SQL})
SELECT g.predicate, g.scored_groups, g.scored_facts, coalesce(x.outliers, 0) AS outliers,
       coalesce(x.outliers, 0)::DOUBLE / g.scored_facts AS outlier_share
FROM (SELECT predicate, count(*) AS scored_groups, sum(n)::BIGINT AS scored_facts FROM lg GROUP BY predicate) g
LEFT JOIN (SELECT predicate, count(*) AS outliers FROM o GROUP BY predicate) x USING (predicate)
"""

TOP_OUTLIER_SUBJECTS_SQL = f"""
SELECT subject, outliers, rank FROM (
  SELECT subject, count(*) AS outliers, row_number() OVER (ORDER BY count(*) DESC, subject)::INTEGER AS rank
  FROM ({OUTLIERS_EXACT_SQL}) o GROUP BY subject) r WHERE rank <= 100
"""

OUTLIER_SEVERITY_TOP_SQL = f"""
SELECT predicate, rank, subject, lexical, value, severity FROM (
  SELECT *, row_number() OVER (PARTITION BY predicate ORDER BY severity DESC NULLS LAST, subject, lexical)::INTEGER AS rank
  FROM (SELECT *, CASE WHEN q3 = q1 THEN NULL WHEN value < lower THEN (lower - value) / (q3 - q1)
                       ELSE (value - upper) / (q3 - q1) END AS severity FROM ({OUTLIERS_EXACT_SQL}) o) s) r
WHERE rank <= 10
"""

UNSCORED_FACTS_SQL = f"""
WITH f AS ({NUMERIC_FACTS_SQL}), c AS ({COHORTS_SQL}), lg AS ({LARGE_GROUPS_SQL})
SELECT f.subject, f.predicate, f.lexical,
       CASE WHEN f.value IS NULL THEN 'null_value' WHEN c.cohort_id IS NULL THEN 'not_eligible'
            ELSE 'small_group' END AS reason
FROM f LEFT JOIN c USING (subject)
WHERE f.value IS NULL OR c.cohort_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM lg WHERE lg.cohort_id = c.cohort_id AND lg.predicate = f.predicate)
"""

CONTAINMENT_PAIRS_SQL = f"""
SELECT id1, id2, relation FROM (
  SELECT p.id1, p.id2,
         CASE WHEN len(list_intersect(a.features, b.features)) = len(a.features)
                   AND len(a.features) = len(b.features) THEN 'equal'
              WHEN len(list_intersect(a.features, b.features)) = len(a.features) THEN 'left_in_right'
              WHEN len(list_intersect(a.features, b.features)) = len(b.features) THEN 'right_in_left' END AS relation
  FROM ({EXACT_SIMILARITY_JOIN_SQL}) p JOIN ({ELIGIBLE_FEATURES_SQL}) a ON a.subject = p.id1
  JOIN ({ELIGIBLE_FEATURES_SQL}) b ON b.subject = p.id2) r
WHERE relation IS NOT NULL
"""

_TRIPLE_FILTERS = {
    "literal_triples": "object_kind = 'literal'",
    "numeric_datatype_triples": f"object_kind = 'literal' AND datatype IN ({_NUMERIC_TYPES})",
    "exclude_predicates": "NOT contains(predicate, 'wikiPageID') AND NOT contains(predicate, 'wikiPageRevisionID')",
    "numeric_lexical_triples":
        "object_kind = 'literal' AND NOT contains(object, '^') AND regexp_matches(object, '[\\p{Nd}.][^\\p{L}]*$')",
    "hypernym_triples": "predicate = 'http://lexicon.example.org/gold/hypernym'",
    "type_triples":
        "predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND contains(object, 'http://kg.example.org/ontology')",
}

_VALID_CHANGES = """
SELECT DISTINCT ON (change_id) change_id, revision_id, lower(trim(op)) AS op, subject, predicate, object, object_kind,
       datatype, lang, event_time, ingest_time
FROM triple_changes WHERE lower(trim(op)) IN ('add', 'delete') AND event_time IS NOT NULL
"""
_TRIPLE = "subject, predicate, object, object_kind, datatype, lang"

# The latest valid change per triple decides; triples without changes keep their presence.
APPLY_TRIPLE_CHANGES_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY {_TRIPLE} ORDER BY event_time DESC, change_id DESC) AS r
  FROM ({_VALID_CHANGES}) v
)
SELECT DISTINCT {_TRIPLE} FROM triples t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.r = 1 AND l.subject IS NOT DISTINCT FROM t.subject
  AND l.predicate IS NOT DISTINCT FROM t.predicate AND l.object IS NOT DISTINCT FROM t.object
  AND l.object_kind IS NOT DISTINCT FROM t.object_kind AND l.datatype IS NOT DISTINCT FROM t.datatype
  AND l.lang IS NOT DISTINCT FROM t.lang)
UNION
SELECT {_TRIPLE} FROM latest WHERE r = 1 AND op = 'add'
"""

# Walk through each triple's changes in time; a period starts where presence begins and ends where it stops.
TRIPLE_HISTORY_SQL = f"""
WITH steps AS (
  SELECT DISTINCT {_TRIPLE}, NULL::TIMESTAMP AS moment, true AS present FROM triples
  UNION ALL
  SELECT {_TRIPLE}, event_time, op = 'add' FROM (
    SELECT *, row_number() OVER (PARTITION BY {_TRIPLE}, event_time ORDER BY change_id DESC) AS r FROM ({_VALID_CHANGES}) v) c
  WHERE r = 1
), turns AS (
  SELECT * FROM (SELECT *, coalesce(lag(present) OVER (PARTITION BY {_TRIPLE} ORDER BY moment NULLS FIRST), false) AS was FROM steps) s
  WHERE present <> was
)
SELECT {_TRIPLE}, valid_from, valid_to FROM (
  SELECT *, moment AS valid_from, lead(moment) OVER (PARTITION BY {_TRIPLE} ORDER BY moment NULLS FIRST) AS valid_to FROM turns) p
WHERE present
"""

_SCREENED = f"""
SELECT a.*, f.lower, f.upper FROM (
  SELECT change_id, {_LOCAL.format('subject')} AS subject, {_LOCAL.format('predicate')} AS predicate, object AS lexical,
         CASE WHEN regexp_matches(object, {_DECIMAL}) AND isfinite(TRY_CAST(trim(object) AS DOUBLE))
              THEN TRY_CAST(trim(object) AS DOUBLE) END AS value
  FROM ({NUMERIC_TRIPLES_SQL.replace('FROM triples', f"FROM ({_VALID_CHANGES}) v")} AND op = 'add') n) a
LEFT JOIN ({COHORTS_SQL}) c USING (subject) LEFT JOIN ({IQR_FENCES_SQL}) f USING (cohort_id, predicate)
"""
STREAM_SCREEN_CHANGES_SQL = f"""
SELECT change_id, subject, predicate, lexical, value,
       CASE WHEN value IS NULL OR lower IS NULL THEN 'unscored' WHEN value < lower OR value > upper THEN 'outlier' ELSE 'plausible' END,
       CASE WHEN value IS NOT NULL THEN lower END, CASE WHEN value IS NOT NULL THEN upper END
FROM ({_SCREENED}) s
"""

_LOG_RATIOS = f"""
SELECT a.subject, a.predicate AS predicate1, b.predicate AS predicate2, a.value AS value1, b.value AS value2, a.cohort_id,
       ln(a.value) - ln(b.value) AS value
FROM typical a JOIN typical b ON a.subject = b.subject AND a.predicate < b.predicate
"""
JOINT_OUTLIERS_SQL = f"""
WITH typical AS (
  SELECT cohort_id, subject, predicate, median(value) AS value FROM (
    SELECT DISTINCT cohort_id, subject, predicate, value FROM ({COHORT_FACTS_SQL}) f
    WHERE value > 0 AND (subject, predicate, lexical) NOT IN (SELECT (subject, predicate, lexical) FROM ({OUTLIERS_EXACT_SQL}) o)) d
  GROUP BY ALL)
SELECT r.subject, predicate1, predicate2, value1, value2, cohort_id, value, lower, upper
FROM ({_LOG_RATIOS}) r JOIN ({_fences(_LOG_RATIOS, 'cohort_id, predicate1, predicate2')}) f USING (cohort_id, predicate1, predicate2)
WHERE value < lower - 1e-9 OR value > upper + 1e-9
"""

# Every property against every type, also those that never meet.
PREDICT_MISSING_TYPES_SQL = f"""
WITH typed AS (SELECT DISTINCT subject, token AS type FROM ({TYPE_TOKENS_SQL}) t),
subjects AS (SELECT DISTINCT subject FROM typed),
used AS (SELECT DISTINCT {_LOCAL.format('subject')} AS subject, {_LOCAL.format('predicate')} AS p FROM triples
         WHERE predicate <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
overall AS (SELECT type, count(*) / (SELECT count(*) FROM subjects) AS share FROM typed GROUP BY type),
having_p AS (SELECT p, count(*) AS n FROM used JOIN subjects USING (subject) GROUP BY p),
together AS (SELECT p, type, count(*) AS n FROM used JOIN typed USING (subject) GROUP BY p, type),
shares AS (SELECT h.p, o.type, o.share, coalesce(t.n, 0) / h.n AS given
           FROM having_p h CROSS JOIN overall o LEFT JOIN together t ON t.p = h.p AND t.type = o.type),
weights AS (SELECT p, CASE WHEN sum((share - given) ** 2) < 1e-20 THEN 0 ELSE sum((share - given) ** 2) END AS w FROM shares GROUP BY p)
SELECT subject, type, sum(w * given) / sum(w) AS confidence
FROM used JOIN weights USING (p) JOIN shares USING (p)
WHERE subject NOT IN (SELECT subject FROM subjects)
GROUP BY subject, type HAVING sum(w) > 0 AND sum(w * given) / sum(w) > 0.5
"""

STREAM_LATE_CHANGES_SQL = """
SELECT change_id, subject, predicate, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT ON (change_id) * FROM triple_changes WHERE lower(trim(op)) IN ('add', 'delete')) c
WHERE event_time IS NULL OR epoch_us(ingest_time) - epoch_us(event_time) > 7200000000::BIGINT
"""

CLASS_ANCESTORS_SQL = """
WITH RECURSIVE r(class_iri, ancestor_iri, distance) AS (
  SELECT class_iri, parent_iri, 1 FROM ontology_classes WHERE parent_iri IS NOT NULL
  UNION ALL
  SELECT r.class_iri, c.parent_iri, r.distance + 1 FROM r JOIN ontology_classes c ON c.class_iri = r.ancestor_iri
  WHERE c.parent_iri IS NOT NULL AND r.distance < 64
)
SELECT class_iri, ancestor_iri, min(distance)::INTEGER AS distance FROM r GROUP BY class_iri, ancestor_iri
"""

def _iri_identity(sql: str) -> str:
    """The same statement with subjects and predicates kept as full IRIs (feature tokens stay local)."""
    return (sql.replace(f"{_LOCAL.format('subject')} AS subject", "subject AS subject")
               .replace(f"{_LOCAL.format('predicate')} AS predicate", "predicate AS predicate")
               .replace(f"SELECT {_LOCAL.format('subject')}, {_LOCAL.format('object')} || 'hypernym'",
                        f"SELECT subject, {_LOCAL.format('object')} || 'hypernym'"))


OUTLIERS_EXACT_IRI_IDENTITY_SQL = _iri_identity(OUTLIERS_EXACT_SQL)

STREAM_EDIT_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, {_LOCAL.format('predicate')} AS predicate,
       count(*) FILTER (WHERE op = 'add') AS adds, count(*) FILTER (WHERE op = 'delete') AS deletes
FROM ({_VALID_CHANGES}) v
WHERE epoch_us(ingest_time) - epoch_us(event_time) <= 7200000000::BIGINT
GROUP BY ALL
"""


def _line_class_sql() -> str:
    from ..functions import ntriples as N
    line = N.LINE.replace("*+", "*").replace("'", "''")
    return (f"CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank' WHEN regexp_matches(line, '^\\s*#') "
            f"THEN 'comment' WHEN regexp_matches(line, '{line}') THEN 'triple' ELSE 'malformed' END")


NTRIPLES_REJECTS_SQL = f"SELECT dump, line_no, line FROM nt_lines WHERE {_line_class_sql()} = 'malformed'"
DUMP_INGEST_REPORT_SQL = f"""
SELECT dump, count(*) AS lines, count(*) FILTER (WHERE c = 'blank') AS blank,
       count(*) FILTER (WHERE c = 'comment') AS comments, count(*) FILTER (WHERE c = 'triple') AS triples,
       count(*) FILTER (WHERE c = 'malformed') AS malformed
FROM (SELECT dump, {_line_class_sql()} AS c FROM nt_lines) l GROUP BY dump
"""

STATEMENTS = {
    "predict_missing_types": PREDICT_MISSING_TYPES_SQL,
    "outliers_exact_iri_identity": OUTLIERS_EXACT_IRI_IDENTITY_SQL,
    "ntriples_rejects": NTRIPLES_REJECTS_SQL,
    "dump_ingest_report": DUMP_INGEST_REPORT_SQL,
    "strip_supertypes": STRIP_SUPERTYPES_SQL,
    "outliers_exact_stripped": OUTLIERS_EXACT_STRIPPED_SQL,
    "predicate_value_profile": PREDICATE_VALUE_PROFILE_SQL,
    "malformed_numeric_literals": MALFORMED_NUMERIC_LITERALS_SQL,
    "local_name_collisions": LOCAL_NAME_COLLISIONS_SQL,
    "cohort_summary": COHORT_SUMMARY_SQL,
    "outlier_summary_by_predicate": OUTLIER_SUMMARY_BY_PREDICATE_SQL,
    "top_outlier_subjects": TOP_OUTLIER_SUBJECTS_SQL,
    "outlier_severity_top": OUTLIER_SEVERITY_TOP_SQL,
    "unscored_facts": UNSCORED_FACTS_SQL,
    "containment_pairs": CONTAINMENT_PAIRS_SQL,
    "class_ancestors": CLASS_ANCESTORS_SQL,
    **{name: f"SELECT * FROM triples WHERE {cond}" for name, cond in _TRIPLE_FILTERS.items()},
    "numeric_facts": NUMERIC_FACTS_SQL,
    "subject_predicates": SUBJECT_PREDICATES_SQL,
    "subject_type_sets": SUBJECT_TYPE_SETS_SQL,
    "subject_hypernym_sets": SUBJECT_HYPERNYM_SETS_SQL,
    "subject_features": SUBJECT_FEATURES_SQL,
    "eligible_subjects": ELIGIBLE_SUBJECTS_SQL,
    "feature_profiles": FEATURE_PROFILES_SQL,
    "feature_vocabulary": FEATURE_VOCABULARY_SQL,
    "vocabulary_features": VOCABULARY_FEATURES_SQL,
    "minhash_signatures": MINHASH_SIGNATURES_SQL,
    "exact_similarity_join": EXACT_SIMILARITY_JOIN_SQL,
    "distance_similarity_join": DISTANCE_SIMILARITY_JOIN_SQL,
    "lsh_similarity_join_vocabulary": LSH_SIMILARITY_JOIN_VOCABULARY_SQL,
    "neighbourhoods": NEIGHBOURHOODS_SQL,
    "cohorts": COHORTS_SQL,
    "cohorts_lossless": COHORTS_LOSSLESS_SQL,
    "cohort_facts": COHORT_FACTS_SQL,
    "cohort_predicates": COHORT_PREDICATES_SQL,
    "property_groups": PROPERTY_GROUPS_SQL,
    "large_groups": LARGE_GROUPS_SQL,
    "group_quartiles": GROUP_QUARTILES_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "outliers_exact": OUTLIERS_EXACT_SQL,
    "outliers_lossless": OUTLIERS_LOSSLESS_SQL,
    "outliers_vocabulary": OUTLIERS_VOCABULARY_SQL,
    "global_predicate_outliers": GLOBAL_PREDICATE_OUTLIERS_SQL,
}


def names() -> list[str]:
    return sorted(STATEMENTS)


def statement(name: str) -> str:
    return STATEMENTS[name]
