SELECT * FROM package_rejects
