from leadflow.cli import main
from leadflow.llm import jobs

if __name__ == "__main__":
    main([jobs], "Prepare a text corpus for training language models.")
