import re
from pathlib import Path

from reshelve.jobs.tables import read_table


def test_readme_examples_run(spark, awkward_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "root": str(tmp_path),
        "documents": read_table(spark, awkward_dir, "sale_docs"),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert (
        namespace["report"].written
        == namespace["store"].alias("sale_read").read().count()
        > 0
    )
    assert namespace["units"].read().columns == ["_id", "id", "market"]
