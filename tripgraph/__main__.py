from tripgraph.cli import main

main()
