from flowtally.cli import main

main()
