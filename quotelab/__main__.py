from quotelab.cli import main

main()
