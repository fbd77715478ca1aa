SELECT *, try_strptime(folder, '%Y%m%d')::DATE AS folder_day
FROM backup_files WHERE strftime(folder_day, '%Y%m%d') = folder
