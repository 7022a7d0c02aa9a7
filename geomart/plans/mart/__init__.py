"""The main job: clean both feeds, tag them with neighborhoods and write the star schema."""
