"""Run ``python -m kickcast.llm``, or submit this file to a cluster."""

from kickcast.llm.cli import main

if __name__ == "__main__":
    main()
