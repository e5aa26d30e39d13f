from reelmill.command import main

main()
