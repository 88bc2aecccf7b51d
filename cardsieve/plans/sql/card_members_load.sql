SELECT * EXCLUDE (delivered_on) FROM delivered_members
