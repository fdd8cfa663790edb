from kithgraph.cli import main

main()
