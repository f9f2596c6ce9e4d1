import os
import re
from importlib import resources

from reshelve.jobs.tables import read_table
from reshelve.llm.queries import RANK_FILE


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = (resources.files("reshelve.llm") / "README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "docs": read_table(spark, sample_dir, "documents"),
        "labels": read_table(spark, sample_dir, "labels"),
        "benchmark": read_table(spark, sample_dir, "benchmark"),
        "rank_file": os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE),
        "output": str(tmp_path / "shards"),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert 0.7 < namespace["shards"].count() / namespace["docs"].count() < 0.95
