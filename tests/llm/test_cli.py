from concurrent.futures import ThreadPoolExecutor

from tallyhouse.llm.cli import COMMANDS, main
from tallyhouse.session import SQL_DEFAULTS
from tests.helpers import settings

# For each command that learns: the tables that it reads and the file that it writes.
LESSONS = {
    "learn-extraction": "pages extraction.npz",
    "learn-languages": "documents languages.npz",
    "learn-quality": "documents labels quality.npz",
}
# For each other command: what it reads, and a column that it adds, or None if it drops rows.
RUNS = {
    "extract-text": ("pages extraction.npz", "text"),
    "judge-urls": ("pages rules.csv", "verdict"),
    "identify-language": ("documents languages.npz", "lang_pred"),
    "score-quality": ("documents quality.npz", "predicted"),
    "drop-near-duplicates": ("documents", None),
    "remove-repeats": ("documents", "kept"),
    "decontaminate": ("documents benchmark", None),
    "mask-personal-data": ("documents", "pii_spans"),
    "fingerprint": ("documents", "tree"),
    "tokenize": ("documents", "token_ids"),
}


def test_every_command_stores_its_result(shop, store, tmp_path):
    (tmp_path / "rules.csv").write_text("action,host,path\nblock,example.com,\n")

    def located(names):
        return [
            str(tmp_path / name) if "." in name else shop.location(name)
            for name in names
        ]

    def learn(command):
        main([command, *located(LESSONS[command].split())])

    def run(command):
        tables = RUNS[command][0].split()
        added = RUNS[command][1]
        main([command, *located(tables), store.root, command])
        given = shop.read(tables[0]).count()
        result = store.read(command)
        assert (
            result.dropna(subset=added).count() == given
            if added
            else 0 < result.count() < given
        )

    assert len(LESSONS) + len(RUNS) == len(COMMANDS)
    with settings(SQL_DEFAULTS), ThreadPoolExecutor(5) as pool:
        list(pool.map(learn, LESSONS))
        list(pool.map(run, RUNS))
