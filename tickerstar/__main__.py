from tickerstar.cli import main

main()
