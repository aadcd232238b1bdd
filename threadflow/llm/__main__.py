from threadflow.cli import main
from threadflow.llm import jobs

main(modules=[jobs])
