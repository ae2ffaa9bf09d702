"""Command line: ``python -m storefolio.llm QUERY CORPUS_DIR [--result-dir DIR]``."""

from storefolio.cli import collect_jobs, main
from storefolio.llm import queries

if __name__ == "__main__":
    main(jobs=collect_jobs(queries))
