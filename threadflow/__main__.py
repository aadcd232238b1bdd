from threadflow.cli import main

main()
