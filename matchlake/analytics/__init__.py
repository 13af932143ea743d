"""Team, player and hero reports, implemented as DataFrame transformations."""
