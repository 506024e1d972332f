import random
from collections import Counter

import corpus_pipeline
from rollbook.llm.plans import read_table
from rollbook.scratch import materialize
from tests.helpers import by_key
from tests.llm.brute_force import load_reference_encoder, generate_random_words


def test_each_stage_processes_previous_stage_output(spark, frame, extract):
    rng = random.Random(12)

    def make_line(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words))

    texts = {n: f"{make_line(120)}\n{make_line(20)}" for n in range(40)}
    unique_line = make_line(30)
    # Synthetic cases: toxic text, an exact duplicate, a duplicated passage and a near-duplicate.
    texts[40] = f"{make_line(30)} you 1d10t, you pathetic loser {make_line(30)}"
    texts[41] = texts[0]
    texts[42] = texts[1].split("\n")[0] + "\n" + unique_line
    texts[43] = "changed " + texts[2]
    docs = frame(
        "doc_id long, text string, lang string, source string, n_chars long",
        *((n, text, "en", "ab"[n % 8 == 0], len(text)) for n, text in texts.items()),
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs := materialize(stage(spark, docs, extract)))
    non_toxic, line_deduped, near_deduped = map(by_key, stage_outputs[:3])
    mixed, packed = (df.collect() for df in stage_outputs[3:])

    assert set(texts) - set(non_toxic) == {40}
    assert set(non_toxic) - set(line_deduped) == {41}
    assert [n for n in line_deduped if line_deduped[n] != non_toxic[n]] == [42]
    assert (line_deduped[42].text, line_deduped[42].n_chars) == (
        unique_line,
        len(unique_line),
    )
    assert set(line_deduped) - set(near_deduped) == {43}

    copy_counts = Counter(row.doc_id for row in mixed)
    assert {copy_counts[n] for n, row in near_deduped.items() if row.source == "b"} == {
        3
    }
    assert {copy_counts[n] for n, row in near_deduped.items() if row.source == "a"} == {
        0,
        1,
    }
    encode = load_reference_encoder("byte_bpe_50k.json")
    token_counts = Counter()
    for row in packed:
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        n: k * (len(encode(near_deduped[n].text)) + 1) for n, k in copy_counts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, small_extract, tmp_path):
    for table in ("documents", "labels"):
        empty_df = read_table(spark, small_extract, table).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in result.columns and result.collect() == []
