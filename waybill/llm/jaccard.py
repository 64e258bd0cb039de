"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. Candidate pairs are generated by
prefix filtering, with tokens ordered by corpus frequency. ``jaccard_tiles`` then applies prefix
filters under additional token orders and computes the overlap of the remaining pairs.

A large cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
Each prefix token is therefore assigned a pivot document, and the other documents in its posting
list are compared with the pivot first. Any edge still needed involves a document that is not yet
connected to its pivot, so comparing those with the full posting list makes the components exact.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.llm.components import connected_components
from waybill.llm.jaccard_tiles import EDGE_SCHEMA, join_tiles
from waybill.llm.shingles import profile_sets, shared_tokens
from waybill.plans.lookup import Lookup, salted_join
from waybill.plans.workspace import stage, stage_with_metrics

# Maximum number of rows in the broadcast table of heavily duplicated texts.
MAX_COPIED_TEXTS = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join. Only ``width`` and ``threshold`` affect the result.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity for a pair to match, inclusive.
        orders: Number of global token orders whose prefix filters a pair must pass.
        group_shingles: Number of shingles a task counts at a time, at about 60 bytes each.
        block_shingles: Approximate number of shingles in a task's in-memory comparison block.
        tile_probes: Approximate number of documents a task compares against one block.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    group_shingles: int = 2**20
    block_shingles: int = 100_000
    tile_probes: int = 128

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.orders) < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1; width and orders positive"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


class JaccardJoin:
    """Similarity self-join of a table with an integer ``doc_id`` and a ``text`` column.

    Texts are read twice and never truncated, so ``documents`` should be a materialized table.
    A null or empty text has no shingles and matches nothing, not even another such text. Rows
    with a null id never match either. Rows that share an id are treated as one document; if
    their texts differ, one is chosen deterministically. Other columns are ignored, and empty
    input produces empty results.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._documents = documents
        self._similarity = similarity
        texts = documents.select(col("doc_id").cast("long"), "text")
        self._profiles, metrics = stage_with_metrics(
            profile_sets(texts, similarity.width), "profiles", total=F.sum("n_shingles")
        )
        self._members = _with_canonical_ids(self._profiles)
        total = metrics["total"] or 0
        filtered_texts = _drop_heavy_duplicates(texts, self._members, total)
        n_groups = total // similarity.group_shingles + 1
        tokens = shared_tokens(
            filtered_texts, self._profiles, similarity.width, n_groups
        )
        canonical_docs = self._members.where(col("doc_id") == col("original"))
        token_sets = tokens.join(
            canonical_docs.select("doc_id", "n_shingles"), "doc_id"
        )
        # Most documents have only unshared shingles in their prefix and are filtered out here.
        self._sets = stage(token_sets.where(self._prefix_length() > 0), "sets")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, or null for a null id.
        """
        non_roots = self._grouped().where(col("doc_id") != col("component_id"))
        return (
            Lookup(non_roots.select("doc_id", "component_id"), "doc_id")
            .attach(self._profiles.select("doc_id", "n_shingles"), rereadable=True)
            .withColumn("component_id", coalesce("component_id", "doc_id"))
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id per component, plus all rows with null ids."""
        is_root = col("doc_id") == col("component_id")
        return _select_representatives(self._documents, self._grouped(), is_root)

    def pairs(self) -> DataFrame:
        """Return all edges between distinct sets: ``doc_id``, a larger ``other_id``, ``jaccard``.

        Documents with identical sets are represented by their smallest (canonical) id, and each
        duplicate gets a single edge to it. Near-duplicates produce quadratically many edges.
        """
        duplicates = self._members.where(col("doc_id") != col("original"))
        return self._links_of_originals().union(
            duplicates.select("original", "doc_id", lit(1.0))
        )

    def link_counts(self) -> DataFrame:
        """Return one row per ``doc_id`` with ``n_links``, the number of documents it matches.

        Exact duplicates are counted without enumerating their pairs; otherwise this is as
        expensive as ``pairs``.
        """
        dups = self._members.groupBy("original").agg((count("*") - 1).alias("n_links"))
        dups = Lookup(dups.where(col("n_links") > 0), "original")
        both_directions = stack(lit(2), "doc_id", "other_id", "other_id", "doc_id")
        edges = (
            self._links_of_originals()
            .select(both_directions)
            .toDF("partner", "original")
        )
        weighted = dups.attach(edges).select("partner", zeroifnull("n_links") + 1)
        totals = (
            dups.rows.union(weighted)
            .groupBy("original")
            .agg(F.sum("n_links").alias("total"))
        )
        with_totals = Lookup(totals, "original").attach(self._members, rereadable=True)
        return with_totals.select("doc_id", zeroifnull("total").alias("n_links"))

    def _links_of_originals(self) -> DataFrame:
        postings = self._postings()
        return self._compare(*self._blocks(postings, postings), every_pair=True)

    def _grouped(self) -> DataFrame:
        """Return the members with their ``component_id``."""
        postings = self._postings()
        non_pivots = postings.where(col("doc_id") != col("pivot"))
        pairs = stage(non_pivots.select("pivot", "doc_id").distinct(), "meetings")
        pivots = pairs.select("pivot", "pivot").toDF("block", "doc_id").distinct()
        edges = stage(self._compare(pivots, pairs.toDF("block", "doc_id")), "links")
        roots = connected_components(edges.select("doc_id", "other_id"))

        with_roots = _with_root(
            _with_root(pairs, roots, "doc_id", "own"), roots, "pivot", "pivots"
        )
        disconnected = with_roots.where(col("own") != col("pivots"))
        unmatched = Lookup(disconnected.select("pivot", "doc_id"), "pivot", "doc_id")
        if unmatched.size:
            members, probes = self._blocks(
                unmatched.attach(non_pivots, "semi", rereadable=True), non_pivots
            )
            edges, metrics = stage_with_metrics(
                self._compare(members, probes, roots), "links", found=count("*")
            )
            if metrics["found"]:
                roots = connected_components(
                    roots.rows.union(edges.select("doc_id", "other_id"))
                )
        return _with_root(self._members, roots, "original", "component_id")

    def _prefix_length(self) -> Column:
        """Return the number of shared tokens in a set's prefix."""
        numerator, denominator = self._similarity.fraction.as_integer_ratio()
        min_overlap = expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        return size("tokens") - min_overlap + 1

    def _postings(self) -> DataFrame:
        """Return one row per prefix token of each set, with the token's ``pivot``.

        The pivot is the most typical document containing the token: the one with the fewest
        rarer shingles. ``max_partner`` is the positional filter bound: the size of the largest
        set that could match the document if this is their first shared token.
        """
        numerator, denominator = self._similarity.fraction.as_integer_ratio()
        prefix = F.slice("tokens", 1, self._prefix_length().cast("int"))
        postings = (
            self._sets.select(
                "doc_id", "n_shingles", size("tokens"), posexplode(prefix)
            )
            .toDF("doc_id", "n_shingles", "n_tokens", "position", "token")
            .withColumn("rest", (col("n_tokens") - col("position")).cast("long"))
        )
        pivot_rank = shiftleft(col("n_shingles") - col("rest"), 32) + F.hash("doc_id")
        pivots = postings.groupBy("token").agg(
            when(count("*") > 1, min_by("doc_id", pivot_rank)).alias("pivot")
        )
        max_partner = expr(
            f"rest * {numerator + denominator} div {numerator} - n_shingles"
        )
        with_pivots = (
            Lookup(pivots.dropna(), "token")
            .attach(postings, "inner", rereadable=True)
            .select(
                "token",
                "pivot",
                "doc_id",
                "n_shingles",
                max_partner.alias("max_partner"),
            )
        )
        return stage(with_pivots, "postings")

    def _blocks(
        self, build_side: DataFrame, probe_side: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign the documents in the build-side postings to blocks and find each block's probes.

        Documents with the same pivot are similar and share most candidates. Blocking them
        together shuffles each candidate once per block instead of once per pair.
        """
        anchored = build_side.groupBy("doc_id", "n_shingles").agg(
            max_by("pivot", "token").alias("anchor")
        )
        n_blocks = ceil(F.sum("n_shingles") / self._similarity.block_shingles).alias(
            "n_blocks"
        )
        with_counts = Lookup(anchored.groupBy("anchor").agg(n_blocks), "anchor").attach(
            anchored
        )
        block = xxhash64("anchor", pmod(xxhash64("doc_id"), "n_blocks")).alias("block")
        members = Lookup(with_counts.select(block, "doc_id"), "doc_id")
        index = (
            members.attach(build_side)
            .groupBy("token", "block")
            .agg(
                F.min("n_shingles").alias("smallest"),
                F.max("max_partner").alias("largest"),
            )
        )
        probes = (
            salted_join(probe_side, index, ["token"], "inner")
            .where(col("smallest") <= col("max_partner"))
            .where(col("n_shingles") <= col("largest"))
        )
        return members.rows, stage(
            probes.select("block", "doc_id").distinct(), "probes"
        )

    def _compare(
        self,
        members: DataFrame,
        probes: DataFrame,
        roots: Lookup | None = None,
        every_pair: bool = False,
    ) -> DataFrame:
        """Match each ``block``'s members against its probes, hash-partitioned into tiles."""
        threshold = self._similarity.fraction
        orders = self._similarity.orders
        n_tiles = ceil(count("*") / self._similarity.tile_probes).alias("n_tiles")
        tile_counts = Lookup(probes.groupBy("block").agg(n_tiles), "block")

        def assign_tiles(df: DataFrame, index: Column, is_probe: bool) -> DataFrame:
            indexed = tile_counts.attach(df, "inner", rereadable=True).withColumn(
                "number", index
            )
            tile = concat_ws(":", "block", "number").alias("tile")
            return indexed.select("doc_id", tile, lit(is_probe).alias("is_probe"))

        all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
        hash_tile = pmod(F.hash("doc_id"), "n_tiles")
        tiles = assign_tiles(members, all_tiles, False).union(
            assign_tiles(probes, hash_tile, True)
        )
        if roots:
            tiles = _with_root(tiles, roots, "doc_id", "root")
        else:
            tiles = tiles.withColumn("root", col("doc_id"))
        return (
            Lookup(tiles, "doc_id")
            .attach(self._sets, "inner", rereadable=True)
            .repartition("tile")
            .sortWithinPartitions("tile", "is_probe")
            .mapInArrow(
                lambda batches: join_tiles(batches, threshold, orders, every_pair),
                from_arrow_schema(EDGE_SCHEMA),
            )
        )


def _with_canonical_ids(profiles: DataFrame) -> DataFrame:
    """Return one row per id, with its row count and the smallest id with the same shingle set."""
    representative = F.min(struct("text_hash", "n_shingles", "digest")).alias("chosen")
    members = (
        profiles.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(representative, count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )
    canonical_ids = (
        members.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(when(count("*") > 1, F.min("doc_id")).alias("original"))
    )
    members = Lookup(canonical_ids.dropna(), "digest").attach(members).drop("digest")
    return stage(
        members.withColumn("original", coalesce("original", "doc_id")), "members"
    )


def _drop_heavy_duplicates(
    texts: DataFrame, members: DataFrame, total: int
) -> DataFrame:
    """Return one text per id, dropping duplicates that make up a large share of all shingles.

    These heavy hitters are provably few enough to broadcast. Counting the other duplicates only
    shifts the frequency order, and is cheaper than shuffling all texts to remove them.
    """
    heavy_hitters = (
        members.where(col("doc_id") != col("original"))
        .groupBy("text_hash")
        .agg(F.min("original").alias("original"), F.sum("n_shingles").alias("weight"))
        .where(col("weight") >= total / MAX_COPIED_TEXTS)
    )
    docs = _select_representatives(
        texts.where(col("doc_id").isNotNull()), members, lit(True)
    )
    is_dup = (xxhash64("text") == col("text_hash")) & (col("doc_id") != col("original"))
    return docs.join(broadcast(stage(heavy_hitters, "copied")), is_dup, "anti")


def _with_root(df: DataFrame, roots: Lookup, id_column: str, name: str) -> DataFrame:
    """Add a column ``name`` with the component root of the id in ``id_column``."""
    packed = df.select(struct("*").alias("row"), col(id_column).alias("doc_id"))
    return roots.attach(packed).select("row.*", coalesce("root", "doc_id").alias(name))


def _select_representatives(
    documents: DataFrame, members: DataFrame, condition: Column
) -> DataFrame:
    """Return one row per member that satisfies ``condition``, plus all rows with null ids."""
    selected_hash = when(condition, col("text_hash")).alias("chosen")
    affected = members.where(~condition | (col("n_rows") > 1)).select(
        "doc_id", selected_hash
    )
    dedup_lookup = Lookup(affected, "doc_id", repeated=count("chosen"))
    packed = documents.select(struct("*").alias("row"), col("doc_id").cast("long"))
    result = dedup_lookup.attach(packed, "anti", rereadable=True).select("row")
    if dedup_lookup.measured["repeated"]:
        duplicates = dedup_lookup.attach(packed, "inner", rereadable=True)
        hash_matches = duplicates.where(xxhash64("row.text") == col("chosen"))
        result = result.union(hash_matches.dropDuplicates(["doc_id"]).select("row"))
    return result.select("row.*")
