SELECT * FROM profile_publish
