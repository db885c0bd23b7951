"""Pseudonymize PII with realistic surrogates, using only DataFrame operations.

Each entity in the corpus maps to one surrogate of the same kind, script and gender, seeded by an
HMAC of its value. Every mention is replaced by that surrogate in the mention's own format, which
preserves coreference. Collisions are retried with the next attempt number, so distinct entities
stay distinct.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fraudprep.errors import InputError
from fraudprep.llm.entities import GIVEN_NAME, EntityFinder, normalize_name
from fraudprep.llm.names import SCRIPTS, Script
from fraudprep.llm.surrogate_values import (
    match_mention_format,
    hmac_sha256,
    generate_candidate_surrogate,
)
from fraudprep.llm.texts import (
    temp_column_name,
    text_hash,
    sanitized_text,
    with_struct_fields,
    replace_text,
)
from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.operators.joins import Lookup, join_lookup
from fraudprep.operators.reshape import union_all

ENTITY_COLUMNS = ["kind", "value", "script", "gender"]
MAX_ATTEMPTS = 48


@dataclass(frozen=True)
class Pseudonymizer:
    """Replaces PII with surrogates that are deterministic for a given ``key`` and corpus.

    Results do not depend on row order or partitioning. Without the key, a surrogate cannot be
    linked to its original value. The key is recoverable from Spark query plans, so treat event
    logs as equally sensitive.
    """

    key: bytes = field(repr=False)
    scripts: Mapping[str, Script] = field(default_factory=lambda: SCRIPTS)

    def replace(self, docs: DataFrame) -> DataFrame:
        """Pseudonymize ``text`` and add ``entities`` with each mention's ``kind`` and ``surrogate``.

        See :class:`EntityFinder` for what is detected. The rest of the text is unchanged, and a
        null text stays null with no entities. The ``n_chars`` column is updated if present.
        """
        finder = EntityFinder(self.scripts)
        key_col = temp_column_name()
        has_names_col = temp_column_name()
        edits_col = temp_column_name()
        edits_df = self._edits(materialize_to_parquet(finder.mentions(docs))).toDF(
            key_col, has_names_col, edits_col
        )
        joined_df = join_lookup(
            docs.withColumn(key_col, text_hash(sanitized_text())), edits_df, [key_col]
        )

        with_names, without_names = (
            split(sanitized_text(), finder.pattern(flag)) for flag in (True, False)
        )
        segments = when(col(has_names_col), with_names).when(
            ~col(has_names_col), without_names
        )
        edits = coalesce(edits_col, array())
        parts = zip_with(segments, edits["surrogate"], lambda a, b: concat_ws("", a, b))
        rewritten_df = replace_text(joined_df, coalesce(array_join(parts, ""), "text"))
        entities = F.filter(edits, lambda edit: edit["kind"].isNotNull())
        entities = transform(entities, lambda entity: entity.dropFields("place")).alias(
            "entities"
        )
        return with_struct_fields(rewritten_df, struct(entities)).drop(
            key_col, has_names_col, edits_col
        )

    def _edits(self, matches: DataFrame) -> DataFrame:
        """Return the ``has_names`` flag and the ordered match replacements for each text hash."""
        mentions_df = matches.filter("kind IS NOT NULL")
        surrogates_df = self.assign(mentions_df.select(ENTITY_COLUMNS).distinct())
        replaced_df = join_lookup(
            mentions_df, surrogates_df, ENTITY_COLUMNS
        ).withColumn("mention", match_mention_format())
        edits_df = replaced_df.drop("surrogate").unionByName(
            matches.filter("kind IS NULL")
        )
        edit = struct("place", "kind", col("mention").alias("surrogate"))
        return edits_df.groupBy("key", "has_names").agg(sort_array(collect_list(edit)))

    def assign(self, entities: DataFrame) -> DataFrame:
        """Assign a ``surrogate`` to each distinct entity.

        Surrogates are unique within a kind and never equal a real value of that kind in the corpus.
        The exception is a given name, which is not identifying and may map to another real one.
        If several entities generate the same candidate in one attempt, the lowest HMAC wins.
        """
        pending_df = entities = materialize_to_parquet(entities)
        identifying_df = entities.filter(col("kind") != GIVEN_NAME)
        reserved_dfs = [
            identifying_df.select("kind", normalize_name(col("value")).alias("claim"))
        ]
        assigned_dfs = []
        surrogate = generate_candidate_surrogate(self.scripts)
        seed = hmac_sha256(self.key, concat_ws("\n", "attempt", *ENTITY_COLUMNS))
        for attempt in range(MAX_ATTEMPTS):
            seeded_df = pending_df.withColumn("attempt", lit(attempt)).withColumn(
                "seed", seed
            )
            candidates_df = seeded_df.withColumn("surrogate", surrogate)
            candidates_df = materialize_to_parquet(
                candidates_df.withColumn("claim", normalize_name(col("surrogate")))
            )
            # Reserved values get an empty seed, which sorts first, so no candidate can claim them.
            claim_dfs = [df.withColumn("seed", lit("")) for df in reserved_dfs]
            claim_dfs.append(
                candidates_df.filter("claim != value").select("kind", "claim", "seed")
            )
            min_seeds_df = (
                union_all(claim_dfs)
                .groupBy("kind", "claim")
                .agg(F.min("seed").alias("seed"))
            )
            winners = Lookup.of(
                min_seeds_df.filter("seed != ''").select("seed", lit(True).alias("won"))
            )
            resolved_df = materialize_to_parquet(
                winners.join_onto(candidates_df, ["seed"])
            )
            assigned_dfs.append(
                resolved_df.filter("won").select(*ENTITY_COLUMNS, "surrogate")
            )
            reserved_dfs.append(resolved_df.filter("won").select("kind", "claim"))
            pending_df = resolved_df.filter("won IS NULL").select(ENTITY_COLUMNS)
            if pending_df.isEmpty():
                return union_all(assigned_dfs)
        raise InputError(
            f"some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
        )
