from lobbylens.cli import main

main()
