"""End-to-end test of the CLI commands, chained through Parquet directories."""

import os

from devtide.cli import main
from devtide.llm.commands import COMMANDS
from tests.llm.support import make_text
from tests.support import assert_same_rows


def test_commands_run_end_to_end(spark, tmp_path):
    texts = [
        f"{make_text(0, 40)} All rights reserved.",
        make_text(1, 40),
        make_text(1, 40),
        make_text(3, 40),
    ]
    pages = [
        (i, f"<nav><a href=/>up</a></nav><p>{text}</p>", text, "xa", i % 2)
        for i, text in enumerate(texts)
    ]
    tables = {
        "pages": spark.createDataFrame(
            pages,
            "doc_id long, html string, main_text string, lang string, quality int",
        ),
        "items": spark.createDataFrame(
            [(1, make_text(3, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / name))
    ranks_path = os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    )
    for command in (
        "extract-text --pages ~/pages --labelled ~/pages --out ~/a",
        "identify-languages --docs ~/a --labelled ~/a --out ~/b",
        "score-quality --docs ~/b --labels ~/pages --out ~/c",
        "drop-near-duplicates --docs ~/c --out ~/d",
        "decontaminate --docs ~/d --benchmark ~/items --threshold 0.9 --out ~/e",
        "remove-repeats --docs ~/e --out ~/f",
        "fingerprint --docs ~/f --bins 64 --out ~/g",
        "scan-licenses --docs ~/g --out ~/h",
        f"encode --docs ~/h --ranks {ranks_path} --out ~/i",
        f"decode --tokens ~/i --ranks {ranks_path} --out ~/j",
        "score-texts --docs ~/h --training doc_id=0 --out ~/scores",
    ):
        assert main(command.replace("~", str(tmp_path)).split(), spark, COMMANDS) == 0
    result = spark.read.parquet(str(tmp_path / "j")).select(
        "doc_id", "lang_pred", "strictest", "decoded"
    )
    assert_same_rows(
        result,
        [
            (0, "xa", "restricted", texts[0].encode()),
            (1, "xa", None, texts[1].encode()),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 2
