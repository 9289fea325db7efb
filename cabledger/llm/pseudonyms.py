"""Replace personal data with surrogates that are consistent and unique across a corpus."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    conv,
    inline,
    lit,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from cabledger.llm.batches import make_row_udf, with_struct_fields
from cabledger.llm.personal_data import GIVEN_NAMES, find_mentions
from cabledger.llm.surrogates import SurrogateGenerator
from cabledger.operators.frames import unique_column_name, union_by_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

# Spark redacts this value in its logs because the config key contains "secret".
SECRET_CONF = "spark.cabledger.surrogates.secret"

_ENTITY_KEY = ["kind", "value"]
_REPLACEMENT_SCHEMA = (
    "struct<start: bigint, end: bigint, kind: string, surrogate: string>"
)
_PSEUDONYMISED_SCHEMA = f"struct<text: string, replaced: array<{_REPLACEMENT_SCHEMA}>>"


def pseudonymise(
    docs: DataFrame,
    secret: str | None = None,
    given_names: Mapping[str, str] = GIVEN_NAMES,
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and record the original spans in ``replaced``.

    An entity maps to the same surrogate across all spellings and documents. Surrogates never collide
    with each other or with a real entity value in the corpus. Null and empty texts are unchanged,
    ids are ignored, and duplicate rows get the same result. ``given_names`` maps lower-case names
    to their kind.

    ``secret`` defaults to the value of ``SECRET_CONF``, then to a digest of all entities, which can
    only be computed with access to the corpus. Set it to keep surrogates stable as the corpus changes,
    or if the corpus has few entities. Entities are checkpointed to the shared directory in plaintext.
    """
    entities_udf = make_row_udf(
        partial(_extract_entities, given_names),
        "array<struct<kind: string, value: string>>",
    )
    doc_entities = docs.select(
        _text_digest().alias("digest"), entities_udf("text").alias("entities")
    )
    mentions = checkpointed(doc_entities.select("digest", inline("entities")))
    entities = checkpointed(mentions.select(_ENTITY_KEY).distinct())
    secret = (
        secret
        or docs.sparkSession.conf.get(SECRET_CONF, None)
        or _derive_corpus_secret(entities)
    )
    surrogates = SurrogateGenerator(secret.encode(), given_names)

    # Tasks can generate any surrogate locally, so only join in the attempt numbers of entities that needed a retry.
    digest_col = unique_column_name(docs, "digest")
    retries_col = unique_column_name(docs, "retries")
    retried = skew_safe_join(
        mentions,
        _resolve_surrogate_collisions(entities, surrogates).filter("attempt > 0"),
        _ENTITY_KEY,
    )
    retries_by_text = retried.groupBy(col("digest").alias(digest_col)).agg(
        to_json(collect_set(struct(*_ENTITY_KEY, "attempt"))).alias(retries_col)
    )
    docs_with_retries = skew_safe_join(
        docs.withColumn(digest_col, _text_digest()),
        checkpointed(retries_by_text),
        [digest_col],
        "left",
    )
    pseudonymise_udf = make_row_udf(
        partial(_pseudonymise_text, given_names, surrogates), _PSEUDONYMISED_SCHEMA
    )
    return with_struct_fields(
        docs_with_retries, pseudonymise_udf("text", retries_col)
    ).drop(digest_col, retries_col)


def _resolve_surrogate_collisions(
    entities: DataFrame, surrogates: SurrogateGenerator
) -> DataFrame:
    """Find each entity's first ``attempt`` whose surrogate collides with no real value or other surrogate."""
    reserved = entities.select(col("value").alias("surrogate"))
    pending = entities
    assignments = []
    for attempt in count():
        surrogate_udf = make_row_udf(
            partial(surrogates.draw, attempt=attempt), "string"
        )
        candidates = pending.withColumn("surrogate", surrogate_udf(*_ENTITY_KEY))
        unique_candidates = candidates.groupBy("surrogate").agg(
            F.min(struct(*_ENTITY_KEY)).alias("entity")
        )
        accepted = checkpointed(
            unique_candidates.join(reserved, "surrogate", "left_anti").select(
                "entity.*", "surrogate"
            )
        )
        assignments.append(accepted.select(*_ENTITY_KEY, lit(attempt).alias("attempt")))
        reserved = reserved.union(accepted.select("surrogate"))
        pending = checkpointed(pending.join(accepted, _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_by_name(assignments)


def _extract_entities(
    given_names: Mapping[str, str], text: str | None
) -> list[tuple[str, str]]:
    return sorted(
        {
            (mention.kind, mention.value)
            for mention in find_mentions(text or "", given_names)
        }
    )


def _pseudonymise_text(
    given_names: Mapping[str, str],
    surrogates: SurrogateGenerator,
    text: str | None,
    retries: str | None,
) -> tuple:
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"]
        for retry in json.loads(retries or "[]")
    }
    parts, replacements, offset = [], [], 0
    for mention in find_mentions(text or "", given_names):
        attempt = attempts.get((mention.kind, mention.value), 0)
        surrogate = surrogates.written(
            mention, text[mention.start : mention.end], attempt
        )
        parts += [text[offset : mention.start], surrogate]
        replacements.append((mention.start, mention.end, mention.kind, surrogate))
        offset = mention.end
    return "".join([*parts, text[offset:]]) if replacements else text, replacements


def _derive_corpus_secret(entities: DataFrame) -> str:
    """Derive a secret by XORing the SHA-256 digests of all entities in 60-bit chunks."""
    digest = sha2(concat_ws(":", *_ENTITY_KEY), 256)
    chunks = (
        conv(substring(digest, start, 15), 16, 10).cast("long")
        for start in (1, 16, 31, 46)
    )
    return json.dumps(entities.agg(*map(bit_xor, chunks)).first())


def _text_digest() -> Column:
    return unhex(md5("text"))
