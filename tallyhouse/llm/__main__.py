"""``python -m tallyhouse.llm <job> ...``"""

from tallyhouse import llm
from tallyhouse.cli import main

if __name__ == "__main__":
    main(jobs={name: getattr(llm, name) for name in llm.__all__})
