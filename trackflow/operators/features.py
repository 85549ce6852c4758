"""Track feature engineering: row-level counts and categories, and statistics fitted on the catalogue."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    contains,
    count,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
)

from trackflow.functions import ColumnOrName
from trackflow.functions.numeric import (
    bin_index,
    cut,
    log_count,
    null_to_zero,
    parse_number,
    safe_divide,
)
from trackflow.functions.text import parse_entries, split_entries
from trackflow.functions.vectors import array_literal
from trackflow.operators.cleaning import median_filler
from trackflow.operators.distributions import compute_quantile_edges
from trackflow.operators.entries import collect_top_entries
from trackflow.operators.lookup import Lookup
from trackflow.session import run_concurrently
from trackflow.sources.datasets import conform_to_schema
from trackflow.sources.schemas import TRACK_FEATURES_SCHEMA
from trackflow.sources.workspace import materialize

# Right-closed bin edges for list lengths, and the bin labels.
TAG_COUNT_EDGES = (0, 10, 50, math.inf)
SIMILAR_COUNT_EDGES = (0, 50, 100, math.inf)
COUNT_CATEGORIES = ("low", "medium", "high")

HIGH_TAG_COUNT = 50
PLAYCOUNT_BINS = 5
NUM_TAG_FLAGS = 10


def add_count_features(raw_df: DataFrame) -> DataFrame:
    """Parse ``playcount`` and add the tag and similar-track counts."""
    return raw_df.withColumns(
        {
            "playcount": parse_number("playcount"),
            "num_tags": size(parse_entries("tags")),
            "num_similar_tracks": size(parse_entries("similar_tracks")),
        }
    )


def add_derived_features(counts_df: DataFrame) -> DataFrame:
    """Add the log playcount, flags, categories and interaction terms derived from the count features."""
    log_df = counts_df.withColumn("log_playcount", log_count("playcount"))
    return add_interaction_features(
        log_df, [("log_playcount", "num_tags"), ("log_playcount", "num_similar_tracks")]
    ).withColumns(
        {
            "high_tag_count": (col("num_tags") > HIGH_TAG_COUNT).cast("int"),
            "has_similar_tracks": (col("num_similar_tracks") > 0).cast("int"),
            "tag_count_category": cut("num_tags", TAG_COUNT_EDGES, COUNT_CATEGORIES),
            "similar_tracks_category": cut(
                "num_similar_tracks", SIMILAR_COUNT_EDGES, COUNT_CATEGORIES
            ),
        }
    )


def add_interaction_features(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add the interaction term ``a_x_b`` for each pair of columns."""
    return df.withColumns({f"{a}_x_{b}": col(a) * col(b) for a, b in pairs})


def build_basic_features(
    raw_df: DataFrame, num_bins: int = PLAYCOUNT_BINS
) -> DataFrame:
    """Impute playcounts, apply :func:`add_derived_features` and add ``binned_playcount`` using exact quantiles."""
    counts_df = add_count_features(raw_df)
    imputed_df = counts_df.transform(median_filler(counts_df, "playcount"))
    edges = compute_quantile_edges(imputed_df, "playcount", num_bins)
    return add_derived_features(imputed_df).withColumn(
        "binned_playcount", bin_index(edges, "playcount")
    )


def add_approximate_bins(
    df: DataFrame,
    column: str,
    num_bins: int = PLAYCOUNT_BINS,
    relative_error: float = 1e-3,
) -> DataFrame:
    """Add approximate quantile ``cut_points`` and each row's ``bin``. Scans the input twice without shuffling it."""
    quantiles = [index / num_bins for index in range(1, num_bins)]
    cut_points = (
        df.agg(
            percentile_approx(column, quantiles, math.ceil(1 / relative_error))
        ).first()[0]
        or []
    )
    return df.withColumns(
        {
            "cut_points": array_literal(cut_points, "double"),
            "bin": bin_index(cut_points, column),
        }
    )


@dataclass(frozen=True)
class TagFlags:
    """Named flags, each set when a track's tag text contains any of the flag's tags as a literal substring."""

    tags_by_flag: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, tags: Sequence[str]) -> "TagFlags":
        """Create one flag per tag, named after the tag."""
        return cls({tag: [tag] for tag in tags})

    def merge(self, flags: Sequence[str], target_flag: str) -> "TagFlags":
        """Merge synonymous flags with a logical OR. ``target_flag`` is created even if none of ``flags`` exist."""
        tags = [
            tag
            for flag in (*flags, target_flag)
            for tag in self.tags_by_flag.get(flag, [])
        ]
        return TagFlags({**self.without(flags).tags_by_flag, target_flag: tags})

    def without(self, flags: Sequence[str]) -> "TagFlags":
        """Return a copy without the given flags, e.g. to drop uninformative ones."""
        return TagFlags(
            {
                flag: tags
                for flag, tags in self.tags_by_flag.items()
                if flag not in flags
            }
        )

    def raised(self, text: ColumnOrName) -> Column:
        """Return the sorted names of the flags that match the tag text."""
        flag_tag_pairs = [
            (flag, tag)
            for flag in sorted(self.tags_by_flag)
            for tag in self.tags_by_flag[flag]
        ]
        matches = array(
            *(when(contains(text, lit(tag)), flag) for flag, tag in flag_tag_pairs)
        )
        return array_except(
            matches.cast("array<string>"), array_literal([None], "string")
        )

    def score(self, matched_flags: ColumnOrName) -> Column:
        """Return the fraction of all flags that appear in ``matched_flags``."""
        return safe_divide(size(matched_flags), lit(len(self.tags_by_flag)))


@dataclass(frozen=True)
class CatalogueStatistics:
    """Artist, tag and title statistics fitted on a training catalogue, which can be joined to any set of tracks.

    Both ``fit`` and ``apply`` require ``artist`` and the array columns ``tag_list`` and ``similar_list``.
    """

    artists: Lookup
    tags: Lookup
    titles: Lookup

    @classmethod
    def fit(
        cls, tracks_df: DataFrame, first_tag_only: bool = False
    ) -> "CatalogueStatistics":
        """Fit the statistics on rows that also have ``track_id``, ``name`` and a non-null ``log_playcount``.

        With ``first_tag_only``, a track's playcount contributes only to its first tag. The input is scanned once:
        artist, title and tag statistics are computed in a single aggregation.
        """
        # Artists use a null kind, so they are partitioned by name alone, which fixes the overall mean's summation order.
        keys_by_kind = {
            None: array("artist"),
            "tag": col("tag_list"),
            "title": array("name"),
        }
        kinds = array(
            *(
                struct(lit(kind).alias("kind"), keys.alias("keys"))
                for kind, keys in keys_by_kind.items()
            )
        )
        is_artist = isnull("kind")
        is_tag = col("kind") == "tag"
        is_title = col("kind") == "title"
        is_included_tag = is_tag & ((col("at") == 0) | lit(not first_tag_only))
        attributed_playcount = when(is_artist | is_included_tag, col("log_playcount"))
        stats_df = materialize(
            tracks_df.select("track_id", "name", "log_playcount", inline_outer(kinds))
            .select("*", posexplode("keys").alias("at", "entry"))
            .filter(is_artist | is_title | isnotnull("entry"))
            .groupBy("kind", "entry")
            .agg(
                count("*").alias("tracks"),
                count(when(is_artist, col("name"))).alias("named"),
                count(attributed_playcount).alias("credited"),
                F.sum(attributed_playcount).alias("total"),
                max_by("log_playcount", when(is_title, col("track_id"))).alias(
                    "latest"
                ),
            )
        )
        artists_df = stats_df.filter(is_artist).selectExpr(
            "entry AS artist",
            "total AS artist_sum",
            "tracks AS artist_rows",
            "named AS artist_track_count",
        )
        tags_df = stats_df.filter(is_tag).select(
            "entry", try_divide("total", "credited").alias("level"), "tracks"
        )
        titles_df = stats_df.filter(is_title).select(
            "entry", col("latest").alias("level")
        )
        return cls.of(artists_df, tags_df, titles_df)

    @classmethod
    def of(
        cls, artists_df: DataFrame, tags_df: DataFrame, titles_df: DataFrame
    ) -> "CatalogueStatistics":
        """Create an instance from precomputed artist, tag and title tables."""
        overall_mean = try_divide(F.sum("artist_sum"), F.sum("artist_rows"))
        return cls(
            *run_concurrently(
                artists_df.sparkSession,
                lambda: Lookup(artists_df, ["artist"], overall_mean=overall_mean),
                lambda: Lookup(tags_df, ["entry"]),
                lambda: Lookup(titles_df, ["entry"]),
            )
        )

    def top_tags(self, n: int) -> list[str]:
        """Return the ``n`` most frequent tags in the training tracks."""
        return list(collect_top_entries(self.tags.table, n))

    def apply(self, tracks_df: DataFrame, id_column: str) -> DataFrame:
        """Add artist means, the smoothed target encoding, tag popularity and the playcount of similar tracks.

        An unseen artist is encoded as the overall mean, unseen tags are skipped, and unseen titles count as 0.
        """

        def explode_and_join(
            lookup: Lookup, array_column: str, value: Column
        ) -> DataFrame:
            return lookup.attach(
                tracks_df.select(id_column, explode_outer(array_column).alias("entry"))
            ).select(id_column, value)

        tag_playcounts_df = explode_and_join(
            self.tags, "tag_list", col("level").alias("tag_level")
        )
        title_playcounts_df = explode_and_join(
            self.titles, "similar_list", null_to_zero("level").alias("title_level")
        )
        list_means_df = (
            tag_playcounts_df.unionByName(title_playcounts_df, allowMissingColumns=True)
            .groupBy(id_column)
            .agg(
                null_to_zero(avg("tag_level")).alias("avg_tag_popularity"),
                avg("title_level").alias("avg_similar_tracks_playcount"),
            )
        )
        overall_mean = lit(self.artists.totals["overall_mean"]).cast("double")
        artist_features = {
            "artist_avg_playcount": col("artist_sum") / col("artist_rows"),
            "artist_target_encoded": (null_to_zero("artist_sum") + overall_mean)
            / (null_to_zero("artist_rows") + 1),
        }
        enriched_df = (
            self.artists.attach(tracks_df)
            .withColumns(artist_features)
            .drop("artist_sum", "artist_rows")
        )
        return enriched_df.join(list_means_df, id_column)


def add_statistics_inputs(raw_df: DataFrame) -> DataFrame:
    """Add the columns required by :class:`CatalogueStatistics` to raw rows."""
    return raw_df.withColumns(
        {
            "log_playcount": log_count(parse_number("playcount")),
            "tag_list": parse_entries("tags"),
            "similar_list": parse_entries("similar_tracks"),
        }
    )


def tag_levels(tracks_df: DataFrame) -> DataFrame:
    """Compute each tag's mean ``log_playcount`` over all tracks that list it, and over those that list it first."""
    exploded_df = tracks_df.select(
        "log_playcount", posexplode_outer("tag_list").alias("at", "tag")
    ).filter(isnotnull("tag"))
    return exploded_df.groupBy("tag").agg(
        count("*").alias("tracks"),
        avg("log_playcount").alias("popularity"),
        avg(when(col("at") == 0, col("log_playcount"))).alias("first_tag_popularity"),
    )


def add_row_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the tag and similar-track arrays and their lengths, then apply :func:`add_derived_features`."""
    parsed_df = cleaned_df.withColumns(
        {
            "tag_list": split_entries("tags"),
            "similar_list": split_entries("similar_tracks"),
        }
    )
    lengths = {"num_tags": size("tag_list"), "num_similar_tracks": size("similar_list")}
    return add_derived_features(parsed_df.withColumns(lengths))


def build_track_features(
    cleaned_df: DataFrame, first_tag_only: bool = False
) -> DataFrame:
    """Build the feature table from a cleaned catalogue.

    Tracks with a negative or null playcount are excluded. Tracks without a name or artist contribute to the
    statistics but are dropped from the output.
    """
    tracks_df = prepare_eligible_tracks(cleaned_df)
    return build_feature_table(
        tracks_df.dropna(subset=["name", "artist"]),
        CatalogueStatistics.fit(tracks_df, first_tag_only),
    )


def prepare_eligible_tracks(cleaned_df: DataFrame) -> DataFrame:
    """Filter to the tracks eligible for catalogue statistics (playcount >= 0) and apply :func:`add_row_features`."""
    return add_row_features(cleaned_df.filter(col("playcount") >= 0))


def build_feature_table(
    tracks_df: DataFrame, statistics: CatalogueStatistics
) -> DataFrame:
    """Build one feature row per track from the output of :func:`add_row_features` and fitted statistics."""
    flags = TagFlags.of(statistics.top_tags(NUM_TAG_FLAGS))
    features_df = statistics.apply(tracks_df, "track_id").withColumns(
        {
            "num_tags_x_avg_similar": col("num_tags")
            * col("avg_similar_tracks_playcount"),
            "tag_popularity_score": flags.score(flags.raised("tags")),
        }
    )
    return conform_to_schema(features_df, TRACK_FEATURES_SCHEMA)
