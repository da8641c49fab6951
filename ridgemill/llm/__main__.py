from ridgemill.cli import main
from ridgemill.llm.jobs import TOPICS

if __name__ == "__main__":
    main(topics=TOPICS)
