"""Probabilistic detection of duplicate patient records, trained on records that are already linked.

Records with the same names, addresses, birth date and gender are grouped into one profile. Each
profile gets a blocking key for every combination of values it could share with another, which gives
an upper bound on the match odds of a pair that shares only those values. If that bound reaches the
threshold, all pairs in the block are scored, regardless of its size. The result is therefore the
same as scoring every pair, but pairs that share only a placeholder name are never compared. Nothing
depends on the format of the ids.

Pairs are scored as in Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each attribute gets
an agreement level (same, close or different), weighted by the likelihood ratio of that level for
linked versus random pairs. Agreement on a rare value weighs more than agreement on a common one.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chartlake.analytics.patients import find_linked_records
from chartlake.functions.times import birth_year, parse_date
from chartlake.operators.skew import salted_join
from chartlake.session import shuffle_partition_count
from chartlake.sources.scratch import materialize
from chartlake.versions import current_records

ATTRIBUTES = ("family", "given", "born", "gender", "city")

# Blocks with more profiles than this are split across tasks.
BLOCK_PROFILES = 48

# These attributes count as close when the corresponding coarser attribute matches.
_COARSE_ATTRIBUTES = {"born": "birth_year", "city": "state"}
_NAME_ATTRIBUTES = ("family", "given")

_NAME_ADDRESS_SCHEMA = (
    "name array<struct<family: string, given: array<string>>>, "
    "address array<struct<city: string, state: string>>"
)
_AGREEMENT_LEVELS = ("same", "close", "different")
_MAX_EDIT_DISTANCE = 2


def find_duplicate_candidates(patients: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return likely unlinked duplicates as pairs of ``patient_id`` and a smaller ``duplicate_of``.

    ``differs`` lists the mismatched attributes. ``match_probability`` assumes that unlinked
    duplicates are about as common as linked ones. The result is empty if there are no links to
    train on. If more than ``BLOCK_PROFILES`` records are identical, the smallest id represents
    them: each record is paired with that id instead of with all the others.
    """
    observation = Observation()
    metrics = (
        F.count("*").alias("records"),
        F.count_if(F.expr("person != id")).alias("linked"),
    )
    records = materialize(_prepare_records(patients).observe(observation, *metrics))
    total = max(observation.get["records"], 1)
    linked = observation.get["linked"]
    profiles = materialize(_build_profiles(records))

    weights = _MatchWeights(_level_counts(records, profiles, total), total, linked)
    ratios = (_likelihood_ratio(attribute, weights) for attribute in ATTRIBUTES)
    mismatches = (
        F.when(F.col(attribute) != "same", attribute) for attribute in ATTRIBUTES
    )
    scored = _add_agreement_levels(_candidates(profiles, weights, threshold)).select(
        F.col("own.profile").alias("profile"),
        F.col("other.profile").alias("match"),
        weights.probability(ratios).alias("match_probability"),
        F.concat_ws(",", *mismatches).alias("differs"),
    )
    matches = materialize(scored.filter(F.col("match_probability") >= threshold))
    return _record_pairs(matches, records, profiles)


@dataclass(frozen=True)
class _MatchWeights:
    """Likelihood ratios of each agreement level for linked versus random record pairs."""

    counts: Mapping[str, int]
    total: int
    linked: int

    def of_value(self, attribute: str, frequency: Column) -> Column:
        return self._rate("linked", attribute, "same") * self.total / frequency

    def of_level(self, attribute: str, level: str) -> float:
        return self._rate("linked", attribute, level) / self._rate(
            "strangers", attribute, level
        )

    def probability(self, ratios: Iterable[Column]) -> Column:
        odds = math.prod(ratios, start=F.lit(2 * self.linked / self.total**2))
        return 1 - 1 / (1 + odds)

    def _rate(self, kind: str, attribute: str, level: str) -> float:
        smoothed = {
            lvl: self.counts[f"{kind}_{attribute}_{lvl}"] + 1
            for lvl in _AGREEMENT_LEVELS
        }
        return smoothed[level] / sum(smoothed.values())


def _prepare_records(patients: DataFrame) -> DataFrame:
    """Return each record's ``traits`` as value sets, their hash, and its linked ``person`` id."""
    columns = (
        "name_family",
        "name_given",
        "gender",
        "birth_date",
        "address_city",
        "address_state",
    )
    current = current_records(
        patients, *columns, lists=F.from_json("raw_json", _NAME_ADDRESS_SCHEMA)
    )
    birth_date = F.col("birth_date")
    traits = {
        "family": [F.array("name_family"), F.col("lists.name.family")],
        "given": [F.col("name_given"), F.flatten(F.array_compact("lists.name.given"))],
        "born": [F.array(F.when(parse_date(birth_date).isNotNull(), birth_date))],
        "birth_year": [F.array(birth_year(birth_date).cast("string"))],
        "gender": [F.array(F.nullif(F.lower("gender"), F.lit("unknown")))],
        "city": [F.array("address_city"), F.col("lists.address.city")],
        "state": [F.array("address_state"), F.col("lists.address.state")],
    }
    value_sets = (
        _normalize_values(arrays).alias(name) for name, arrays in traits.items()
    )
    prepared = current.join(
        find_linked_records(patients).toDF("id", "group_id"), "id", "left"
    ).select(
        "id",
        F.coalesce("group_id", "id").alias("person"),
        F.struct(*value_sets).alias("traits"),
    )
    return prepared.withColumn("profile", F.unhex(F.md5(F.to_json("traits"))))


def _normalize_values(lists: Sequence[Column]) -> Column:
    """Merge the arrays into a sorted set of lowercase strings with only letters and digits."""
    texts = F.array_compact(F.flatten(F.array_compact(F.array(*lists))))
    cleaned = F.transform(
        texts, lambda text: F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")
    )
    return F.sort_array(F.array_except(cleaned, F.lit([""])))


def _build_profiles(records: DataFrame) -> DataFrame:
    """Return distinct profiles with record counts (``size``) and value frequencies (``bearers``)."""
    keys = ["attribute", "value"]
    profiles = records.groupBy("profile", "traits").agg(
        F.count("*").alias("size"), F.min("id").alias("least_id")
    )
    flattened = profiles.select("profile", "size", "traits.*")
    values = flattened.unpivot(["profile", "size"], list(ATTRIBUTES), *keys)
    values = materialize(values.withColumn("value", F.explode("value")))
    counts = salted_join(
        values, values.groupBy(*keys).agg(F.sum("size").alias("bearers")), keys
    )
    entries = F.collect_list(
        F.struct(F.concat_ws(" ", *keys).alias("value"), "bearers")
    )
    return profiles.join(
        counts.groupBy("profile").agg(entries.alias("bearers")), "profile"
    )


def _profile_struct(name: str) -> Column:
    return F.struct("profile", "traits.*", "bearers").alias(name)


def _candidates(
    profiles: DataFrame, weights: _MatchWeights, threshold: float
) -> DataFrame:
    """Return all profile pairs within each block, plus a self-pair per multi-record profile."""
    blocks = materialize(_generate_blocking_keys(profiles, weights, threshold))
    num_tiles = F.ceil(F.col("count") / BLOCK_PROFILES).alias("tiles")
    shared_blocks = (
        blocks.groupBy("block").count().filter("count > 1").select("block", num_tiles)
    )
    members = materialize(salted_join(blocks, shared_blocks, ["block"])).join(
        profiles, "profile"
    )

    salt = F.pmod(F.xxhash64("profile"), "tiles").alias("tile")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    # Repartition explicitly: Spark sizes tasks by input, a poor estimate of the pairwise work.
    left = members.select("block", salt, _profile_struct("own"))
    left = left.repartition(
        shuffle_partition_count(profiles.sparkSession), "block", "tile"
    )
    pairs = left.join(
        members.select("block", all_salts, _profile_struct("other")), ["block", "tile"]
    )
    self_pairs = profiles.filter("size > 1").select(
        _profile_struct("own"), _profile_struct("other")
    )
    return (
        pairs.filter("own.profile < other.profile")
        .select("own", "other")
        .union(self_pairs)
    )


def _generate_blocking_keys(
    profiles: DataFrame, weights: _MatchWeights, threshold: float
) -> DataFrame:
    """Generate a blocking key per profile and agreement pattern that can reach the threshold.

    Two matching profiles always appear together in the block for their rarest shared values.
    """
    patterns = profiles.select(_profile_struct("own"))
    for attribute in ATTRIBUTES:
        patterns = patterns.withColumn(
            attribute, F.explode(_possible_agreements(attribute, weights))
        )
    upper_bound = weights.probability(
        F.col(f"{attribute}.ratio") for attribute in ATTRIBUTES
    )
    block_key = F.xxhash64(*(f"{attribute}.value" for attribute in ATTRIBUTES))
    return patterns.filter(upper_bound >= threshold).select(
        "own.profile", block_key.alias("block")
    )


def _possible_agreements(attribute: str, weights: _MatchWeights) -> Column:
    """Return an attribute's matchable values and a wildcard, each with its max likelihood ratio."""

    def make_option(value: Column, ratio: Column | float) -> Column:
        return F.struct(value.alias("value"), F.lit(ratio).alias("ratio"))

    def make_exact_option(value: Column) -> Column:
        return make_option(
            value, weights.of_value(attribute, _value_frequency(attribute, value))
        )

    close_ratio = weights.of_level(attribute, "close")
    # The attribute may be missing from the other profile, which gives a ratio of 1.
    wildcard_ratio = F.lit(max(weights.of_level(attribute, "different"), 1.0))
    non_unique = F.filter(
        f"own.{attribute}", lambda value: _value_frequency(attribute, value) > 1
    )
    options = [F.transform(non_unique, make_exact_option)]
    if attribute in _COARSE_ATTRIBUTES:
        coarse = F.col(f"own.{_COARSE_ATTRIBUTES[attribute]}")
        options.append(
            F.transform(
                coarse, lambda v: make_option(F.concat(F.lit("~"), v), close_ratio)
            )
        )
    if attribute in _NAME_ATTRIBUTES:
        wildcard_ratio = F.greatest(
            wildcard_ratio, F.when(F.size(f"own.{attribute}") > 0, close_ratio)
        )
    return F.concat(*options, F.array(make_option(F.lit("*"), wildcard_ratio)))


def _value_frequency(attribute: str, value: Column) -> Column:
    return F.map_from_entries("own.bearers")[F.concat(F.lit(f"{attribute} "), value)]


def _add_agreement_levels(pairs: DataFrame) -> DataFrame:
    """Add each attribute's best agreement level, or null if it is missing on either side."""
    is_close = {
        "family": _is_fuzzy_match("family"),
        "given": _is_fuzzy_match("given"),
        "born": _has_exact_match("birth_year"),
        "gender": _has_exact_match("gender"),
        "city": _has_exact_match("state"),
    }
    levels = (
        F.when(_has_exact_match(name), "same")
        .when(is_close[name], "close")
        .when(~_has_exact_match(name) | ~is_close[name], "different")
        .alias(name)
        for name in ATTRIBUTES
    )
    # A generator prevents Spark from duplicating the comparisons wherever a level is referenced.
    return pairs.select("*", F.inline(F.array(F.struct(*levels))))


def _level_counts(
    records: DataFrame, profiles: DataFrame, total: int
) -> Mapping[str, int]:
    """Count each agreement level among linked records and among pseudo-random profile pairs."""
    bucket = F.pmod(F.xxhash64("profile"), F.lit(math.ceil(total / 4))).cast("string")
    members = records.selectExpr("'linked' AS kind", "person AS group", "profile")
    members = members.union(profiles.select(F.lit("strangers"), bucket, "profile"))
    members = materialize(members.groupBy("kind", "group", "profile").count())
    anchors = members.groupBy("kind", "group").agg(F.min("profile").alias("profile"))
    anchors = salted_join(
        anchors, profiles.select("profile", _profile_struct("other")), ["profile"]
    )
    enriched = salted_join(
        members, profiles.select("profile", _profile_struct("own")), ["profile"]
    )
    pairs = salted_join(enriched, anchors.drop("profile"), ["kind", "group"])
    pairs = pairs.withColumn(
        "count", F.expr("count - int(own.profile = other.profile)")
    )
    sums = (
        F.expr(
            f"sum(count) FILTER (WHERE kind = '{kind}' AND {attribute} = '{level}')"
        ).alias(f"{kind}_{attribute}_{level}")
        for kind in ("linked", "strangers")
        for attribute in ATTRIBUTES
        for level in _AGREEMENT_LEVELS
    )
    return (
        _add_agreement_levels(pairs.filter("count > 0"))
        .agg(*sums)
        .fillna(0)
        .first()
        .asDict()
    )


def _likelihood_ratio(attribute: str, weights: _MatchWeights) -> Column:
    shared = F.array_intersect(f"own.{attribute}", f"other.{attribute}")
    min_frequency = F.array_min(
        F.transform(shared, lambda value: _value_frequency(attribute, value))
    )
    level_col = F.col(attribute)
    ratio = F.when(level_col == "same", weights.of_value(attribute, min_frequency))
    for level in ("close", "different"):
        ratio = ratio.when(level_col == level, weights.of_level(attribute, level))
    return ratio.otherwise(1.0)


def _record_pairs(
    matches: DataFrame, records: DataFrame, profiles: DataFrame
) -> DataFrame:
    profile_sizes = profiles.select("profile", "size", "least_id")
    members = salted_join(records.drop("traits"), profile_sizes, ["profile"])
    is_representative = (F.col("size") <= BLOCK_PROFILES) | (
        F.col("id") == F.col("least_id")
    )
    left = salted_join(members, matches, ["profile"])
    left = materialize(
        left.filter(is_representative | (F.col("profile") == F.col("match")))
    )
    right = members.filter(is_representative).select(
        "profile", F.struct("id", "person")
    )
    pairs = salted_join(left, right.toDF("match", "other"), ["match"])
    return (
        pairs.filter("person != other.person")
        .select(
            F.greatest("id", "other.id").alias("patient_id"),
            F.least("id", "other.id").alias("duplicate_of"),
            "match_probability",
            "differs",
        )
        .distinct()
    )


def _if_both_present(attribute: str, comparison: Column) -> Column:
    return F.when(
        F.least(F.size(f"own.{attribute}"), F.size(f"other.{attribute}")) > 0,
        comparison,
    )


def _has_exact_match(attribute: str) -> Column:
    return _if_both_present(
        attribute, F.arrays_overlap(f"own.{attribute}", f"other.{attribute}")
    )


def _is_fuzzy_match(name: str) -> Column:
    """Check whether names match by edit distance (typos) or substring (suffixes, double names)."""

    def is_similar(left: Column, right: Column) -> Column:
        is_typo = F.levenshtein(left, right, _MAX_EDIT_DISTANCE) >= 0
        return is_typo | F.contains(left, right) | F.contains(right, left)

    found = F.exists(
        f"own.{name}", lambda a: F.exists(f"other.{name}", lambda b: is_similar(a, b))
    )
    return _if_both_present(name, found)
