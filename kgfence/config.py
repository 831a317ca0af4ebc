"""Vocabulary and defaults of the outlier job.

Every value here is a parameter of some operator; the operators take them as
keyword arguments so that a caller can point the job at another graph.
"""

from __future__ import annotations

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"

# Namespace of the graph's own classes; a type triple counts when its object contains it.
TYPE_NAMESPACES = ("http://kg.example.org/ontology",)

HYPERNYM_PREDICATE = "http://lexicon.example.org/gold/hypernym"

# The four datatypes whose literals are read as numbers (exact, case-sensitive match).
NUMERIC_DATATYPES = (
    "http://www.w3.org/2001/XMLSchema#double",
    "http://www.w3.org/2001/XMLSchema#integer",
    "http://www.w3.org/2001/XMLSchema#nonNegativeInteger",
    "http://kg.example.org/datatype/squareKilometre",
)

# Identifier properties: a predicate IRI containing any of these substrings is not a measurement.
EXCLUDED_PREDICATES = ("wikiPageID", "wikiPageRevisionID")

# Suffix that keeps a hypernym token apart from a type of the same name.
HYPERNYM_SUFFIX = "hypernym"

# The thirteen generic classes that the opt-in stripping step removes from feature sets.
GENERIC_CLASSES = (
    "Activity", "Organisation", "Agent", "SportsLeague", "Person", "Athlete", "Event",
    "Place", "PopulatedPlace", "Region", "Species", "Eukaryote", "Location",
)

# Similarity cut-offs: exact score strictly above MIN_SIMILARITY, Jaccard distance strictly below MAX_DISTANCE.
MIN_SIMILARITY = 0.6
MAX_DISTANCE = 0.45

# A (cohort, property) group is scored only when it holds strictly more facts than this.
GROUP_SIZE_LIMIT = 10

# Tukey fence multiplier.
FENCE_K = 1.5

# Feature hashing width (2^20 buckets) and the MinHash family.
NUM_FEATURES = 1 << 20
MINHASH_PRIME = 2038074743
MINHASH_TABLES = 3

STRATEGIES = ("exact", "hashing", "vocabulary", "lossless")
