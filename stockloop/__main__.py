from stockloop.cli import main

main()
