from hexloom.cli import main

main()
