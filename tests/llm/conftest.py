import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text

# The insult, addresses and card number are synthetic test data.
INSULT = "blorghead"
PASSAGE = generate_text("passage", 55)
BENCHMARK_ITEMS = [
    (7, generate_text("item", 30)),
    (10, "Short, known ANSWER"),
    (9, None),
    (None, "nameless item"),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a directory of tables with a few matches for each operator, plus edge-case rows."""
    texts = [generate_text(seed, 40, 300) for seed in range(150)]
    texts += [
        f"{generate_text(seed, 30, 300)} {INSULT} {INSULT}s" for seed in range(150, 190)
    ]
    texts += [
        generate_text("original", 200),
        generate_text("original", 200),
        generate_text("original", 200).upper() + " indeed",
        f"{generate_text('a')} {BENCHMARK_ITEMS[0][1].upper()}! {generate_text('b')} short known answer",
        BENCHMARK_ITEMS[0][1],
        f"{generate_text('c')}\n{PASSAGE}",
        f"{PASSAGE}\t{generate_text('d')} a nameless item",
        f"{generate_text('e')} 😂 ann.b@mail.example.org, 192.0.2.1 or 300.1.1.1; +1 (202) 555-0199.",
        f"{generate_text('f')} 4111 1111 1111 1111 and 4111 1111 1111 1112",
        f"Licensed under CC BY-NC 4.0.\n{generate_text('g')} All rights\nRESERVED",
        *EDGE_CASE_TEXTS,
    ]
    ids = range(len(texts))
    sources = ["big", "big", "big", "Zed", "émile", "", None]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [["en", None][doc_id % 2] for doc_id in ids],
            "source": [
                "tiny" if doc_id == 3 else sources[doc_id % 7] for doc_id in ids
            ],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "labels": {
            "doc_id": range(191),
            "toxic": [*(int(INSULT in text) for text in texts[:190]), None],
        },
        "benchmark": dict(zip(("item_id", "text"), zip(*BENCHMARK_ITEMS))),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
