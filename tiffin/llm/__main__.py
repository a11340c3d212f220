"""Entry point of ``python -m tiffin.llm``."""

from tiffin.llm.cli import main

if __name__ == "__main__":
    main()
