SELECT * FROM replayed_letters
