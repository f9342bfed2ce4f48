"""Train an unpruned word trigram model on a corpus and score documents with it.

Neither the vocabulary nor the trie is broadcast. Texts are grouped into *blocks* of half a million
tokens, whose distinct words are joined with the vocabulary. Each block's trigrams are then shuffled to
their shards in compressed *packets*, first for counting and later for lookup, so each task opens few
shards. Lookup results are also sent in packets and aggregated by document. Words are identified by a
64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    mix64,
    row_sums,
    find_run_offsets,
    to_list_array,
)
from riskloom.llm.parcels import (
    FAN_OUT,
    RECORDS_PER_BATCH,
    PACKET_SCHEMA,
    Route,
    pack,
    receive_in_batches,
    receive_grouped,
    unpack,
)
from riskloom.llm.tasks import (
    Batches,
    select_texts_by_unique_id,
    map_batches,
    iter_text_chunks,
)
from riskloom.llm.trigram_model import (
    QUANTIZATION_STEP,
    TrigramModel,
    bigram_keys,
    aggregate_trigram_counts,
)
from riskloom.operators.frames import summarize, union
from riskloom.operators.ordering import with_running_totals
from riskloom.sources import storage
from riskloom.sources.scratch import Workspace, new_scratch_path, stored, workspace

_BOUNDARY_ID = 0
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, trains array<boolean>, tokens binary"
)


def _to_single_row(**arrays: np.ndarray | pa.Array) -> dict:
    return {
        name: to_list_array([0, len(values)], values) for name, values in arrays.items()
    }


def _iter_blocks(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Yield each block as a dict of NumPy arrays keyed by column name."""
    for batch in batches:
        for block in batch.to_struct_array():
            columns = {
                name: block[name].values.to_numpy(False)
                for name in block
                if name != "tokens"
            }
            yield columns | {"tokens": unpack(block["tokens"])[0]}


def _tokenize_batches(batches: Batches) -> Iterator[dict]:
    """Yield blocks whose ``tokens`` index a per-block ``words`` dictionary. A boundary token ends each text."""

    def build_block(chunks: list[tuple]) -> dict:
        doc_ids, lengths, train_mask, hashes = map(np.concatenate, zip(*chunks))
        encoded = pa.array(hashes).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        words = encoded.dictionary
        counts = np.bincount(
            tokens[np.repeat(train_mask, lengths)], minlength=len(words)
        )
        columns = _to_single_row(
            doc_ids=doc_ids,
            lengths=lengths,
            trains=train_mask,
            words=words,
            counts=counts,
        )
        return columns | {"tokens": [pack(tokens[None])]}

    chunks = []
    for batch, texts in iter_text_chunks(batches):
        words, hashes = texts.lower().hashed_words()
        hashes = np.insert(hashes.view(np.int64), words.bounds[1:], _BOUNDARY_ID)
        chunks.append(
            (
                batch["doc_id"].to_numpy().copy(),
                words.counts + 1,
                batch["trains"].to_numpy(False),
                hashes,
            )
        )
        if sum(len(chunk[-1]) for chunk in chunks) >= RECORDS_PER_BATCH:
            yield build_block(chunks)
            chunks = []
    if chunks:
        yield build_block(chunks)


def _build_token_blocks(
    documents: DataFrame, train_filter: Column, scratch: Workspace
) -> DataFrame:
    texts = select_texts_by_unique_id(documents).withColumn(
        "trains", F.coalesce(train_filter, F.lit(False))
    )
    blocks = map_batches(
        texts,
        _tokenize_batches,
        f"{_BLOCK_SCHEMA}, words array<long>, counts array<int>",
    )
    return scratch.store(blocks.withColumn("block", F.monotonically_increasing_id()))


def _vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training word with its count ``n`` and a 1-based ``id`` assigned by descending count."""
    block_counts = blocks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, n)"
    ).filter("n > 0")
    word_counts = summarize(block_counts, ["word"], n="sum(n)").withColumn(
        "id", F.lit(1)
    )
    return with_running_totals(
        word_counts, [], [F.desc("n"), "word"], ["id"]
    ).selectExpr("word", "n", "id_so_far AS id")


def _remap_token_ids(batches: Batches) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        tokens, local_ids, vocab_ids = map(block.pop, ("tokens", "places", "ids"))
        id_map = np.zeros(tokens.max() + 1, np.int64)
        id_map[local_ids] = vocab_ids
        yield _to_single_row(**block) | {"tokens": [pack(id_map[tokens][None])]}


def _encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the block-local ids in ``tokens`` with vocabulary ids."""
    known_words = blocks.selectExpr("block", "posexplode(words) AS (place, word)").join(
        vocabulary, "word"
    )
    id_maps = summarize(
        known_words, ["block"], places="collect_list(place)", ids="collect_list(id)"
    )
    joined = blocks.join(id_maps, "block", "left").drop("block", "words", "counts")
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("places", "ids")}
    )
    return map_batches(joined, _remap_token_ids, _BLOCK_SCHEMA)


def _extract_trigrams(block: dict[str, np.ndarray], model: TrigramModel) -> np.ndarray:
    """Return the trigram ending at each token as a (3, n) array, left-padding texts with boundary tokens."""
    trigrams = np.stack([np.roll(block["tokens"], lag) for lag in (2, 1, 0)])
    trigrams[0, sizes_to_offsets(block["lengths"])[:-1]] = model.boundary_id
    return trigrams


def _extract_training_trigrams(
    block: dict[str, np.ndarray], model: TrigramModel
) -> np.ndarray:
    return _extract_trigrams(block, model).compress(
        np.repeat(block["trains"], block["lengths"]), axis=1
    )


def _count_frequent_bigrams(model: TrigramModel, batches: Batches) -> Iterator[dict]:
    max_frequent_id = model.last_ids[model.counts > model.shard_tokens].max()
    for block in _iter_blocks(batches):
        bigrams = _extract_training_trigrams(block, model)[1:]
        candidate_bigrams = bigrams.compress(
            bigrams.max(axis=0) <= max_frequent_id, axis=1
        )
        yield dict(
            zip(
                ("pair", "n"),
                np.unique(bigram_keys(*candidate_bigrams), return_counts=True),
            )
        )


def _sender_hash(block: dict[str, np.ndarray]) -> int:
    return mix64(block["doc_ids"][:1]).item()


def _route_by_shard(model: TrigramModel, fan_out: int) -> Route:
    """Build a route that partitions records by the shard of the trigram in their first three fields."""
    return Route(lambda records: model.shards(records[:3]), model.n_shards, fan_out)


def _route_by_document(n_partitions: int, fan_out: int) -> Route:
    """Build a route that hash-partitions records by the document id in their first field."""
    return Route(
        lambda records: (mix64(records[0]) % n_partitions).view(np.int64),
        n_partitions,
        fan_out,
    )


def _emit_trigram_counts(
    model: TrigramModel, route: Route, batches: Batches
) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        if block["trains"].any():
            trigrams = _extract_training_trigrams(block, model)
            yield route.send(
                np.vstack(
                    aggregate_trigram_counts(
                        trigrams, np.ones(trigrams.shape[1], np.int64)
                    )
                ),
                _sender_hash(block),
            )


def _write_shard(model: TrigramModel, records: np.ndarray, shard: int) -> dict:
    model.write_shard(shard, records[:3], records[3])
    return {"shard": [shard]}


def _build_model_metadata(
    blocks: DataFrame,
    vocabulary: DataFrame,
    folder: str,
    prior: float,
    shard_tokens: int,
) -> TrigramModel:
    """Build the model metadata that is shipped to tasks, including the trigram-to-shard mapping."""
    count_classes = (
        summarize(vocabulary, ["n"], last_id="max(id)").toArrow().sort_by("last_id")
    )
    last_ids, counts = (
        np.append(0, count_classes[name].to_numpy()) for name in ("last_id", "n")
    )
    n_texts, boundary_id = vocabulary.filter(F.col("word") == _BOUNDARY_ID).select(
        "n", "id"
    ).first() or (0, 0)
    model = TrigramModel(
        folder,
        prior,
        shard_tokens,
        n_texts,
        boundary_id,
        last_ids,
        counts,
        counts[:0],
        counts[:0],
    )
    if counts.max() > shard_tokens:
        bigram_counts = map_batches(
            blocks, partial(_count_frequent_bigrams, model), "pair long, n long"
        )
        heavy_hitters = (
            summarize(bigram_counts, ["pair"], n="sum(n)")
            .filter(F.col("n") > shard_tokens)
            .toArrow()
            .sort_by("pair")
        )
        model = replace(
            model,
            heavy_pairs=heavy_hitters["pair"].to_numpy(),
            heavy_counts=heavy_hitters["n"].to_numpy(),
        )
    return model


def _write_model(blocks: DataFrame, model: TrigramModel, fan_out: int) -> None:
    storage.ensure_directory(blocks.sparkSession, f"{model.folder}/shards")
    route = _route_by_shard(model, fan_out)
    counts = route.relay(
        map_batches(blocks, partial(_emit_trigram_counts, model, route), PACKET_SCHEMA)
    )
    receive_grouped(counts, partial(_write_shard, model), "shard long").write.parquet(
        f"{model.folder}/written"
    )
    metadata = {
        name: np.asarray(value).tolist()
        for name, value in asdict(model).items()
        if name != "folder"
    }
    storage.write_json(blocks.sparkSession, f"{model.folder}/model.json", metadata)


def _score_unigrams(model: TrigramModel, batches: Batches) -> Iterator[dict]:
    """Compute the components of each document's score that need no shard lookup."""
    base_terms = np.log10(model.unigram(model.counts))
    terms = model.unigram_terms(model.counts)
    for block in _iter_blocks(batches):
        tokens = block["tokens"]
        prev_tokens = np.roll(block["tokens"], 1)
        offsets = sizes_to_offsets(block["lengths"])
        count_classes = np.searchsorted(model.last_ids, tokens)
        steps = model.heavy_count(bigram_keys(prev_tokens, tokens))
        heavy_idx = np.flatnonzero(steps)
        steps[heavy_idx] = model.bigram_steps(
            prev_tokens[heavy_idx], tokens[heavy_idx], steps[heavy_idx]
        )
        yield {
            "doc_id": block["doc_ids"],
            "n_tokens": block["lengths"],
            "n_known": row_sums(tokens > 0, offsets),
            "base_score": row_sums(base_terms[count_classes], offsets),
            "score": row_sums(terms[count_classes], offsets) + model.opening_term(),
            "heavy_steps": row_sums(steps, offsets),
        }


def _emit_lookup_requests(
    model: TrigramModel, route: Route, batches: Batches
) -> Iterator[dict]:
    """Emit each trigram whose last two words are in the vocabulary, along with its document id."""
    for block in _iter_blocks(batches):
        records = np.vstack(
            [
                _extract_trigrams(block, model),
                np.repeat(block["doc_ids"], block["lengths"]),
            ]
        )
        yield route.send(
            records.compress(records[1:3].all(axis=0), axis=1), _sender_hash(block)
        )


def _emit_lookup_results(
    model: TrigramModel, route: Route, requests: np.ndarray, shard: int
) -> dict:
    """Look up quantized scores in a shard and emit their sum for each run of requests from one document."""
    steps = model.look_up(shard, requests[:3])
    run_offsets = find_run_offsets(requests[3])
    return route.send(
        np.stack([requests[3, run_offsets[:-1]], row_sums(steps, run_offsets)]), shard
    )


def _sum_lookup_results(results: np.ndarray, _partition_id: int) -> dict:
    encoded = pa.array(results[0]).dictionary_encode()
    return {
        "doc_id": encoded.dictionary,
        "steps": np.bincount(encoded.indices, results[1]),
    }


def _scores(
    blocks: DataFrame,
    model: TrigramModel,
    passes: int,
    fan_out: int,
    scratch: Workspace,
) -> DataFrame:
    written_shards = blocks.sparkSession.read.parquet(f"{model.folder}/written").toDF(
        "address"
    )
    request_route = _route_by_shard(model, fan_out)
    result_route = _route_by_document(blocks.count() // passes + 1, fan_out)

    def run_lookup_pass(pass_idx: int) -> DataFrame:
        pass_blocks = blocks.filter(
            F.pmod(F.xxhash64("doc_ids"), F.lit(passes)) == pass_idx
        )
        requests = request_route.relay(
            map_batches(
                pass_blocks,
                partial(_emit_lookup_requests, model, request_route),
                PACKET_SCHEMA,
            )
        )
        matched_requests = requests.join(written_shards, "address", "semi")
        results = result_route.relay(
            receive_in_batches(
                matched_requests,
                partial(_emit_lookup_results, model, result_route),
                PACKET_SCHEMA,
            )
        )
        return scratch.store(
            receive_grouped(results, _sum_lookup_results, "doc_id long, steps long")
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, heavy_steps long"
    scores = map_batches(blocks, partial(_score_unigrams, model), schema)
    scores = scores.join(union(map(run_lookup_pass, range(passes))), "doc_id", "left")
    scores = scores.withColumn(
        "score",
        F.col("score") + F.expr("heavy_steps + coalesce(steps, 0)") * QUANTIZATION_STEP,
    )
    return stored(scores.drop("heavy_steps", "steps"), "lm-scores")


def fit_and_score(
    documents: DataFrame,
    train_filter: Column | None = None,
    folder: str | None = None,
    prior: float = 16.0,
    shard_tokens: int = 2**20,
    passes: int = 2,
    fan_out: int = FAN_OUT,
) -> tuple[TrigramModel, DataFrame]:
    """Train on the documents matching ``train_filter`` (all by default), then ``score`` every document.

    ``train_filter`` is a predicate on ``doc_id`` and ``text``. The model is written to a new ``folder``
    (in scratch storage by default), which PyArrow must be able to access from every executor. ``prior``
    sets the smoothing strength, and ``shard_tokens`` sets the shard size without affecting scores.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(
        spark, folder or new_scratch_path(spark, "trigram-model")
    )
    with workspace(spark, "trigrams") as scratch:
        with workspace(spark, "words") as vocab_scratch:
            blocks = _build_token_blocks(
                documents,
                F.lit(True) if train_filter is None else train_filter,
                vocab_scratch,
            )
            _vocabulary(blocks).write.parquet(
                f"{folder}/vocabulary", compression="zstd"
            )
            vocabulary = spark.read.parquet(f"{folder}/vocabulary")
            blocks = scratch.store(_encode_blocks(blocks, vocabulary))
        model = _build_model_metadata(blocks, vocabulary, folder, prior, shard_tokens)
        _write_model(blocks, model, fan_out)
        return model, _scores(blocks, model, passes, fan_out, scratch)


def load_model(spark: SparkSession, folder: str) -> TrigramModel:
    """Load a model written by ``fit_and_score``."""
    metadata = storage.read_json(spark, f"{folder}/model.json")
    arrays = {
        name: np.array(value, np.int64)
        for name, value in metadata.items()
        if isinstance(value, list)
    }
    return TrigramModel(storage.qualify_path(spark, folder), **metadata | arrays)


def score(
    documents: DataFrame, model: TrigramModel, passes: int = 2, fan_out: int = FAN_OUT
) -> DataFrame:
    """Score each document, tokenized as its ASCII-lowercased words followed by an end-of-text token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), and the log10 probability of
    the text under the unigram model (``base_score``) and the trigram model (``score``). Null or empty
    text has only the end-of-text token. Rows with a null id are dropped, and the rest are deduplicated
    by id. Increasing ``passes`` lowers peak scratch disk usage, and ``fan_out`` is the maximum number
    of shards a block writes to without a relay stage; neither affects scores.
    """
    vocabulary = documents.sparkSession.read.parquet(f"{model.folder}/vocabulary")
    with workspace(documents.sparkSession, "trigrams") as scratch:
        blocks = scratch.store(
            _encode_blocks(
                _build_token_blocks(documents, F.lit(False), scratch), vocabulary
            )
        )
        return _scores(blocks, model, passes, fan_out, scratch)
