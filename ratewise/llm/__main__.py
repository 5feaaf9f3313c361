from ratewise.cli import main
from ratewise.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
