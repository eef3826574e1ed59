"""Entry point for running a corpus job with ``python -m panelcast.llm`` or ``spark-submit``."""

from panelcast.llm.cli import main

if __name__ == "__main__":
    main()
